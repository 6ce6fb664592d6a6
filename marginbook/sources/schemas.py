"""Schemas of the input and history tables."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Each sheet's columns from left to right. They are read as strings and converted later.
TIMESHEET_CELLS = ("date_text", "project_text", "stage", "department", "task", "hours")
REGISTER_CELLS = ("project_code", "project_name", "contract_price", "purchase_cost")

SHEET_POSITION = {"source_file": "string", "row_no": "bigint"}
REGISTER = {**SHEET_POSITION, **dict.fromkeys(REGISTER_CELLS, "string")}

TABLES: Mapping[str, Schema] = {
    "timesheet": {
        **SHEET_POSITION,
        **dict.fromkeys(TIMESHEET_CELLS, "string"),
        "received_at": "timestamp",
    },
    "gs_register": REGISTER,
    "iss_register": REGISTER,
    "row_colors": {**SHEET_POSITION, "color": "string"},
    "salaries": {"department": "string", "annual_salary": "double"},
    "workbooks": {
        "upload_id": "bigint",
        "source_file": "string",
        "received_at": "timestamp",
        "content": "binary",
    },
    "project_snapshots": {
        "snapshot_id": "bigint",
        "report_date": "date",
        "project_code": "string",
        "project_name": "string",
        "project_type": "string",
        "status": "string",
        "contract_price": "decimal(15,2)",
        "purchase_cost": "decimal(15,2)",
        "labor_cost": "decimal(15,2)",
        "total_cost": "decimal(15,2)",
        "profit": "decimal(15,2)",
        "profit_margin": "decimal(5,2)",
        "total_hours": "decimal(10,2)",
        "efficiency_score": "decimal(10,2)",
        "created_at": "timestamp",
    },
    "department_snapshots": {
        "snapshot_id": "bigint",
        "report_date": "date",
        "department": "string",
        "total_hours": "decimal(10,2)",
        "total_labor_cost": "decimal(15,2)",
        "num_projects": "bigint",
        "num_tasks": "bigint",
        "hourly_rate": "decimal(10,2)",
        "created_at": "timestamp",
    },
    "report_log": {
        "log_id": "bigint",
        "report_type": "string",
        "report_date": "date",
        "file_path": "string",
        "summary": "string",
        "created_at": "timestamp",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{column}` {dtype}" for column, dtype in schema.items())
