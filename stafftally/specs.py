"""Report specifications: modules, measures and roster layouts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from stafftally.period import ReportingPeriod

# Credit roles: the owner who reported a record, or a collaborator listed on it.
OWN, COLLAB = "own", "collab"

# Composite key, because record ids are not unique across modules.
RECORD_KEY = ("module_no", "record_id")
# Sort order for stored record tables: the same key with the more selective column first.
RECORD_SORT_KEYS = RECORD_KEY[::-1]


@dataclass(frozen=True)
class ModuleSpec:
    """A record type, with its report labels and its source workbook, sheet and id column."""

    module_no: int
    prefix: str
    label: str
    workbook_name: str
    data_sheet: str
    id_column: str


# The six modules of a standard installation, in report order.
STANDARD_MODULES = (
    ModuleSpec(
        0,
        "program",
        "Program Activities",
        "Program_Activities_Export.xlsx",
        "Program Activity Data",
        "program_id",
    ),
    ModuleSpec(
        1,
        "indirect",
        "Indirect Activities",
        "Indirect_Activity_Export.xlsx",
        "Indirect Activity Data",
        "activity_id",
    ),
    ModuleSpec(
        2,
        "coalition",
        "Coalitions",
        "Coalition_Export.xlsx",
        "Coalition Data",
        "coalition_id",
    ),
    ModuleSpec(
        3,
        "partnership",
        "Partnerships",
        "Partnership_Export.xlsx",
        "Partnership Data",
        "partnership_id",
    ),
    ModuleSpec(
        4,
        "pse",
        "PSE",
        "PSE_Site_Activity_Export.xlsx",
        "PSE Data",
        "pse_id",
    ),
    ModuleSpec(
        5,
        "story",
        "Success Stories",
        "Success_Story_Export.xlsx",
        "Success Story Data",
        "story_id",
    ),
)


@dataclass(frozen=True)
class Measure:
    """One of the six counts computed per person and module."""

    role: str
    event: str
    suffix: str

    @property
    def name(self) -> str:
        """The measure's column name in a counts table."""
        return f"{self.role}_{self.event}"

    @property
    def windowed(self) -> bool:
        """Whether the reporting window applies. Year-to-date measures count the whole export."""
        return self.event != "created_ytd"

    def header(self, label: str, period: ReportingPeriod) -> str:
        """Return this measure's display header for the given module or total `label`."""
        return f"{label} {self.suffix.format(month=period.label)}"


# The measures in report order, with their header suffixes.
MEASURES = (
    Measure(OWN, "created", "Created {month}"),
    Measure(OWN, "modified", "Modified {month}"),
    Measure(OWN, "created_ytd", "Created YTD"),
    Measure(COLLAB, "created", "Collaborated Created {month}"),
    Measure(COLLAB, "modified", "Collaborated Modified {month}"),
    Measure(COLLAB, "created_ytd", "Collaborated Created YTD"),
)
MEASURE_NAMES = tuple(measure.name for measure in MEASURES)
TOTAL_LABEL = "Total Entries"
TOTAL_COLUMNS = tuple(f"total_{measure.name}" for measure in MEASURES)
WINDOW_TOTAL_COLUMNS = tuple(
    f"total_{measure.name}" for measure in MEASURES if measure.windowed
)


@dataclass(frozen=True, eq=False)
class RosterLayout:
    """An agency's staff roster schema, with the columns and sort order of its scorecard.

    Attributes:
        name: The layout name used in outputs.
        name_columns: A single full-name column, or several columns to concatenate with spaces.
        headers: The scorecard's leading columns in order, mapped to their display headers.
        attributes: Additional roster columns shown on the scorecard.
        lead_sort: An attribute to sort by before the name. All-digit values sort numerically.
        vacancy_names: Full-name placeholders that mark a vacant position.
        missing_name_part: The placeholder for a null part of a concatenated name.
    """

    name: str
    name_columns: tuple[str, ...]
    headers: Mapping[str, str]
    attributes: tuple[str, ...] = ()
    lead_sort: str | None = None
    vacancy_names: tuple[str, ...] = ()
    missing_name_part: str = "nan"


POSITION = RosterLayout(
    name="position",
    name_columns=("staff_name",),
    headers={
        "unit": "Unit #",
        "job_class": "Job Class",
        "zero_entries": "0 Entries",
        "staff_name": "Name",
        "email": "email",
    },
    attributes=("unit", "job_class"),
    lead_sort="unit",
    vacancy_names=("N/A", "NEW", "OPEN"),
)
PERSON = RosterLayout(
    name="person",
    name_columns=("first_name", "last_name"),
    headers={"zero_entries": "0 Entries", "staff_name": "Name", "email": "Email"},
)
LAYOUTS = (POSITION, PERSON)
