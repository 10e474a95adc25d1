"""Defines the sheets that a tenant must provide and the columns to read from each."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from stafftally.specs import PERSON, POSITION, ModuleSpec

STAFF_WORKBOOK = "Staff_List.xlsx"
POSITION_SHEET = "Position Staff List"
PERSON_SHEET = "Person Staff List"
USER_WORKBOOK = "User_Export.xlsx"


class CellType(Enum):
    """The type used to parse a column's cells. Only ID and DAY values can fail validation."""

    TEXT = auto()
    ID = auto()
    DAY = auto()
    FLAG = auto()


@dataclass(frozen=True)
class Sheet:
    """A source sheet in workbooks named `file_name`, with one header per target table column."""

    file_name: str
    name: str
    headers: tuple[str, ...]
    module_no: int | None = None


@dataclass(frozen=True)
class SheetTable:
    """A typed table loaded from one or more sheets."""

    name: str
    columns: Mapping[str, CellType]
    sheets: tuple[Sheet, ...]


ACCOUNT_SHEETS = SheetTable(
    "accounts",
    {"full_name": CellType.TEXT, "email": CellType.TEXT, "is_active": CellType.FLAG},
    (Sheet(USER_WORKBOOK, "User Data", ("full_name", "email", "is_active")),),
)


def roster_sheets(
    file_name: str = STAFF_WORKBOOK,
    position_sheet: str = POSITION_SHEET,
    person_sheet: str = PERSON_SHEET,
) -> list[SheetTable]:
    """Return both roster table specs, named by layout. Sheet names vary by organisation."""
    return [
        SheetTable(
            POSITION.name,
            dict.fromkeys(("unit", "job_class", "staff_name", "email"), CellType.TEXT),
            (
                Sheet(
                    file_name, position_sheet, ("UNIT #", "JOB CLASS", "NAME", "E-MAIL")
                ),
            ),
        ),
        SheetTable(
            PERSON.name,
            dict.fromkeys(("last_name", "first_name", "email"), CellType.TEXT),
            (
                Sheet(
                    file_name,
                    person_sheet,
                    ("Last Name", "First Name", "Email Address"),
                ),
            ),
        ),
    ]


def record_sheets(modules: Sequence[ModuleSpec]) -> SheetTable:
    """Return the table spec for the modules' data sheets, each with its own ID column name."""
    columns = {
        "record_id": CellType.ID,
        "reported_by_email": CellType.TEXT,
        "created": CellType.DAY,
        "modified": CellType.DAY,
    }
    shared_headers = tuple(columns)[1:]
    sheets = tuple(
        Sheet(
            m.workbook_name, m.data_sheet, (m.id_column, *shared_headers), m.module_no
        )
        for m in modules
    )
    return SheetTable("records", columns, sheets)


def collaborator_sheets(modules: Sequence[ModuleSpec]) -> SheetTable:
    """Return the table spec for the modules' collaborator sheets."""
    sheets = tuple(
        Sheet(m.workbook_name, "Collaborators", (m.id_column, "user"), m.module_no)
        for m in modules
    )
    columns = {"record_id": CellType.ID, "user_name": CellType.TEXT}
    return SheetTable("collaborators", columns, sheets)


def export_sheets(modules: Sequence[ModuleSpec]) -> list[SheetTable]:
    """Return the table specs for the application's exports: accounts, records and collaborators."""
    return [ACCOUNT_SHEETS, record_sheets(modules), collaborator_sheets(modules)]


def required_sheet_tables(modules: Sequence[ModuleSpec]) -> list[SheetTable]:
    """Return the specs of all tables that a monthly run reads from a tenant's workbooks."""
    return roster_sheets() + export_sheets(modules)


def file_names(tables: Iterable[SheetTable]) -> list[str]:
    """Return the tables' distinct source file names, sorted by code point."""
    return sorted({sheet.file_name for table in tables for sheet in table.sheets})
