"""Domain constants and user-configurable settings."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

HOURS_PER_YEAR = 2080

# Each project type has its own register. Only GS projects have a status.
PROJECT_TYPES = ("GS", "ISS")

# Maps GS register row colors to statuses, in report display order.
STATUS_BY_COLOR = {
    "Green": "Success",
    "Dark Green": "Negotiation",
    "White": "In Progress",
    "Yellow": "Fail",
}
UNKNOWN = "Unknown"
STATUSES = (*STATUS_BY_COLOR.values(), UNKNOWN)

# Unique key of a register row, also used as the tie-breaker when ordering projects.
REGISTER_ORDER = ("project_type", "source_file", "row_no")


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters for price imputation. ``bins`` is the number of bins per feature."""

    trees: int = 100
    seed: int = 42
    depth: int = 6
    bins: int = 128


@dataclass(frozen=True)
class SheetNames:
    """Workbook sheet names. The timesheet is matched by suffix, and registers by full name."""

    timesheet_suffix: str = "Work Hour"
    gs: str = "GS Project"
    iss: str = "ISS Project"


@dataclass(frozen=True)
class Thresholds:
    """Thresholds that trigger management rules. Rates, margins and shares are percentages."""

    efficiency_deviation: float = 100
    failure_rate: float = 10
    overload_factor: float = 1.5
    margin: float = 15
    labor_share: float = 40


@dataclass(frozen=True)
class Settings:
    """Configuration for a single run.

    ``code_prefixes`` lists the prefixes used to identify project codes in time entries.
    ``register_lengths`` maps each project type to the last sheet position of its register, for
    sheets with unrelated content below it; by default the entire sheet is read.
    ``status_by_color`` maps row colors to statuses.
    ``writeback`` controls whether imputed amounts apply to every row with the same code, or only to
    the row with the missing values.
    ``hours_per_year`` is the number of working hours covered by an annual salary.
    ``imputed`` enables imputed amounts in individual queries and streams; the main job always uses them.
    ``single_line_csv`` declares that no CSV field contains a line break, making large files splittable.
    """

    code_prefixes: Sequence[str] = PROJECT_TYPES
    register_lengths: Mapping[str, int] = field(default_factory=dict)
    status_by_color: Mapping[str, str] = field(default_factory=STATUS_BY_COLOR.copy)
    writeback: Literal["code", "row"] = "code"
    hours_per_year: float = HOURS_PER_YEAR
    imputed: bool = False
    single_line_csv: bool = False
    sheets: SheetNames = SheetNames()
    forest: ForestSettings = ForestSettings()
    thresholds: Thresholds = Thresholds()

    def __post_init__(self) -> None:
        if self.writeback not in ("code", "row"):
            raise ValueError(
                f"writeback must be 'code' or 'row', not {self.writeback!r}"
            )
        if not self.hours_per_year > 0:
            raise ValueError("hours_per_year must be positive")
        if isinstance(self.code_prefixes, str) or not (
            self.code_prefixes and all(self.code_prefixes)
        ):
            raise ValueError(
                "code_prefixes must list at least one prefix, and no empty one"
            )
        if not set(self.register_lengths) <= set(PROJECT_TYPES):
            raise ValueError(
                f"register_lengths may name only the types {', '.join(PROJECT_TYPES)}"
            )
        if not (
            self.status_by_color and set(self.status_by_color.values()) <= set(STATUSES)
        ):
            raise ValueError(
                f"status_by_color must map colors to {', '.join(STATUSES)}"
            )

    @classmethod
    def from_json(cls, json_str: str) -> "Settings":
        """Parse settings from a JSON object. All fields are optional, and unknown keys raise an error."""
        overrides = json.loads(json_str)
        sections = {
            "sheets": SheetNames,
            "forest": ForestSettings,
            "thresholds": Thresholds,
        }
        return cls(
            **overrides
            | {
                name: factory(**overrides.get(name, {}))
                for name, factory in sections.items()
            }
        )
