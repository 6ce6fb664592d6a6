"""A low-cardinality dataset that exercises combinations of nulls, ties, duplicates and boundary values.

All data is synthetic, including the malformed cells and the invalid JSON.
"""

import random
from datetime import date

from tests.builders import (
    entry,
    make_project,
    make_sheet_entry,
    make_snapshot,
    make_upload,
    make_workbook,
)

FILES = ["a.xlsx", "B.xlsx", "分所 1/Q3.xlsx", "𠮷.xlsx", "ｚ.xlsx"]
CODES = [
    *(f"GS{number}" for number in range(1, 15)),
    *(f"ISS{number}-A" for number in range(1, 15)),
    "GS٣",
]
EDGE_CASE_CODES = [None, "", " ", "gs1", "GS1 ", "FM7", "GS99"]
EDGE_CASE_TEXTS = [
    None,
    "",
    "team meeting",
    "gs1",
    "MGS7 ISS8",
    "GS1办公",
    "GS1-办公",
    "ISS3-B",
    "GS404",
    "ＣＡＦＥ 𠮷",
    "GS",
]
NAMES = [
    None,
    "",
    " ",
    "Cafe 𠮷",
    " cafe 𠮷",
    "名" * 50,
    "𠮷" * 51,
    'two\nlines, "quoted"',
    *map("site {}".format, range(40)),
]
DEPARTMENTS = [
    None,
    "",
    "Design",
    "design",
    "Design ",
    "Site",
    "H.S.E.",
    "Studio `K`",
    "Façade",
    "Façade",
]
HOURS = [
    "1",
    "2",
    "4",
    "0.5",
    " 2 ",
    "+3",
    ".5",
    "6.",
    "1e1",
    "4\t",
    "-2",
    "-4",
    "0.1",
    "0.2",
    "-0.3",
    "400",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "0",
    "8d",
    "2f",
    "1,000",
    "NaN",
    "inf",
    "Infinity",
    "1e999",
    "８",
    "1_0",
    "0x10",
    ".",
    "2　",
]
PRICES = ["1000", "1000", "2500.5", "4e4", "80000", " 120000 ", "95", "-500"]
COSTS = ["700", "1000", "1000", "2000.25", "30000", "-1"]
WEEKS = [
    "7/1-7/7",
    "07/01-07/07",
    "7/15-7/21",
    "12/30-1/5",
    "2/29",
    "2/30",
    "9/30",
    "13/1",
    "0/5",
    "2024/7/1",
    "７/１",
]
RECEIVED_TIMESTAMPS = [
    "2023-10-31T23:59:59.999999",
    "2024-01-02",
    "2024-02-28T20:00",
    "2024-06-30T23:59:59",
    "2024-07-01",
    "2024-07-14T16:00",
    "2024-07-15",
    "2024-09-30T17:00",
    "2025-02-28",
    "2025-03-01",
]
REPORT_DATES = [
    "2024-05-31",
    "2024-07-01",
    "2024-08-15",
    "2024-08-31",
    "2024-09-01",
    "2024-09-30",
    "2024-10-01",
]
SUMMARIES = [
    None,
    "",
    "{}",
    "7",
    '{"total_profit": 12.5}',
    ' {"total_profit": -3e2, "note": "亏"} ',
    '{"total_profit": 4}',
    '{"total_profit": "9"}',
    '{"total_profit": "NaN"}',
    '{"total_profit": null}',
    '{"total_profit": true}',
    '{"Total_Profit": 5}',
    '{"rerun": {"total_profit": 77}}',
    '[{"total_profit": 88}]',
    '{"total_profit": 99, "total_cost"',
    '{"total_profit": 98} trailing',
    "{'total_profit': 97}",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def make_register_rows() -> list[dict]:
        return [
            make_project(
                choice(CODES * 2 + EDGE_CASE_CODES),
                choice(PRICES * 8 + EDGE_CASE_NUMBERS),
                choice(COSTS * 10 + EDGE_CASE_NUMBERS),
                choice(NAMES),
                source_file=choice(FILES[1:]),
            )
            for _ in range(45)
        ]

    def random_report_date() -> date:
        return date.fromisoformat(choice(REPORT_DATES))

    timesheet = [
        entry(
            choice(
                [f"{code} fit-out" for code in CODES[:-4]]
                + CODES[-1:]
                + EDGE_CASE_TEXTS
            ),
            choice(HOURS * 4 + EDGE_CASE_NUMBERS),
            choice(DEPARTMENTS),
            choice([*WEEKS, None, "TBD"]),
            choice(RECEIVED_TIMESTAMPS),
            task=choice([None, "", "drawing"]),
            source_file=choice(FILES[:-1]),
        )
        for _ in range(300)
    ]
    # Give one project more departments than fit in a single pair-counting block.
    timesheet += [entry("GS2", "1", f"crew {i}") for i in range(70)]
    timesheet += [entry("GS99", hours, "Reversed") for hours in ("0.1", "0.2", "-0.3")]
    timesheet += [entry("overhead", "3", "Uncoded"), *timesheet[:8]]
    timesheet = [
        {"source_file": FILES[0], **row, "row_no": row_no}
        for row_no, row in enumerate(timesheet, start=1)
    ]
    amounts = [None, 0, -0.01, -2500, -2500, -40.5, 99.99, 100, 1234567.89]
    return {
        "timesheet": timesheet + timesheet[4:12] + timesheet[4:6],
        "gs_register": [*make_register_rows(), make_project("GS99", "500", "500")],
        "iss_register": make_register_rows(),
        "row_colors": [
            {
                "source_file": name,
                "row_no": row_no,
                "color": choice(["Green", "Dark Green", "White", "Yellow", "green"]),
            }
            for name in FILES
            for row_no in range(1, 41)
        ],
        "workbooks": [
            make_upload(
                make_workbook([make_sheet_entry("GS1", 2)], [["GS1", "shop", None, 5]]),
                FILES[0],
            ),
            make_upload(make_workbook(), FILES[1]),
            make_upload(b"not a workbook", FILES[2]),
        ],
        "project_snapshots": [
            make_snapshot(
                choice([*CODES, "", "GS1 ", "gs1"]),
                choice(REPORT_DATES),
                snapshot_id=snapshot_id,
                project_name=choice([*NAMES, "长" * 40_000]),
                project_type=choice(["GS", "GS", "GS", "ISS", None]),
                status=choice(["Success", "Fail", "In Progress", "Unknown", None]),
                contract_price=choice(amounts),
                total_cost=choice(amounts),
                profit=choice(amounts),
                profit_margin=choice([None, -200, 0, 12.25, 12.26]),
                total_hours=choice([None, 0, -1.5, 2.5, 1234.5]),
                efficiency_score=choice(amounts),
            )
            for snapshot_id in rng.sample(range(2**60, 2**60 + 1000), 260)
        ],
        "department_snapshots": [
            {
                "report_date": random_report_date(),
                "department": choice([*DEPARTMENTS[1:], "crew 1", "crew 2", "crew 3"]),
                "total_hours": choice([None, None, 0, 8]),
                "total_labor_cost": choice(amounts),
                "num_projects": choice([None, 0, 3]),
            }
            for _ in range(110)
        ],
        "report_log": [
            {
                "report_type": choice(
                    ["daily_summary", "daily_summary", "Daily_Summary", None]
                ),
                "report_date": choice(
                    [random_report_date(), random_report_date(), None]
                ),
                "file_path": choice(["reports/daily_summary.txt", "", None]),
                "summary": summary,
            }
            for summary in SUMMARIES * 6
        ],
    }
