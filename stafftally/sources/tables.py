"""Input table schemas and a reader that enforces them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stafftally.operators.credits import Exports
from stafftally.operators.rosters import clean_roster, staff_emails, union_rosters
from stafftally.session import apply_defaults
from stafftally.specs import LAYOUTS, STANDARD_MODULES, ModuleSpec, RosterLayout

_RECORD_COLUMNS = {
    "module_no": "bigint",
    "record_id": "bigint",
    "reported_by_email": "string",
    "created": "timestamp_ntz",
    "modified": "timestamp_ntz",
}
_ROUTE_COLUMNS = {
    "agency_name": "string",
    "send_from": "string",
    "send_to": "string",
    "cc": "string",
}

# Columns required by every job that reads the table.
REQUIRED_COLUMNS = {
    "module_catalog": {
        "module_no": "bigint",
        "module_label": "string",
        "workbook_name": "string",
        "data_sheet": "string",
        "id_column": "string",
    },
    "report_routes": {"agency_id": "bigint", **_ROUTE_COLUMNS},
    "tenant_routes": {
        "route_id": "bigint",
        "tenant_id": "bigint",
        "layout": "string",
        **_ROUTE_COLUMNS,
    },
    "position_roster": {
        "agency_id": "bigint",
        "unit": "string",
        "job_class": "string",
        "staff_name": "string",
        "email": "string",
    },
    "person_roster": {
        "agency_id": "bigint",
        "last_name": "string",
        "first_name": "string",
        "email": "string",
    },
    "user_accounts": {"full_name": "string", "email": "string", "is_active": "int"},
    "module_records": _RECORD_COLUMNS,
    "record_collaborators": {
        "module_no": "bigint",
        "record_id": "bigint",
        "user_name": "string",
    },
    "nightly_records": {
        **_RECORD_COLUMNS,
        "exported_at": "timestamp_ntz",
        "arrival_id": "bigint",
        "received_at": "timestamp_ntz",
    },
    "untyped_records": {
        "line_id": "bigint",
        "module_no": "bigint",
        "record_id": "string",
        "reported_by_email": "string",
        "created": "string",
        "modified": "string",
    },
    "export_workbooks": {
        "file_id": "bigint",
        "tenant_id": "bigint",
        "file_name": "string",
        "header_row": "int",
        "received_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
}

# Columns required only by the jobs that request them.
OPTIONAL_COLUMNS = {
    "user_accounts": {"agency_id": "bigint", "created": "timestamp_ntz"},
    "module_records": {"title": "string", "notes": "string"},
}

# The catalog is configuration that is collected to the driver, so its size is capped.
MAX_MODULES = 1000


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    actual: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise `MissingColumnsError` listing any required columns missing from `source`."""
    present = set(actual)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def declared_schema(table: str) -> str:
    """Return the table's required columns as a DDL string."""
    return ", ".join(
        f"{name} {dtype}" for name, dtype in REQUIRED_COLUMNS[table].items()
    )


@dataclass(frozen=True)
class InputTables:
    """Reads input tables stored under `folder` as `<table>.parquet` files or directories.

    Every job starts from an instance, so it also applies the default config to the caller's session.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self):
        apply_defaults(self.spark)

    def read(self, table: str, *optional_cols: str) -> DataFrame:
        """Read only the required and requested optional columns, cast to their declared types."""
        columns = REQUIRED_COLUMNS[table] | {
            c: OPTIONAL_COLUMNS[table][c] for c in optional_cols
        }
        df = self.spark.read.parquet(f"{self.folder}/{table}.parquet")
        require_columns(df.columns, columns, table)
        return df.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in columns.items())
        )

    def exports(
        self, records: Sequence[str] = (), accounts: Sequence[str] = ()
    ) -> Exports:
        """Read records, collaborators and accounts, including the given optional columns."""
        return Exports(
            self.read("module_records", *records),
            self.read("record_collaborators"),
            self.read("user_accounts", *accounts),
        )

    def roster(self, layout: RosterLayout) -> DataFrame:
        """Read and clean the roster for `layout`."""
        return clean_roster(self.read(f"{layout.name}_roster"), layout)

    def rosters(self) -> dict[RosterLayout, DataFrame]:
        """Return all cleaned rosters, keyed by layout."""
        return {layout: self.roster(layout) for layout in LAYOUTS}

    def staff(self) -> DataFrame:
        """Return the union of both cleaned rosters: agency_id, layout, staff_name, email."""
        return union_rosters(self.rosters())

    def staff_emails(self) -> DataFrame:
        """Return the distinct (agency_id, email) pairs across both rosters."""
        return staff_emails(self.staff())

    def modules(self) -> list[ModuleSpec]:
        """Return the catalog's modules in report order."""
        rows = self.read("module_catalog").take(MAX_MODULES + 1)
        if len(rows) > MAX_MODULES:
            raise ValueError(f"module_catalog lists more than {MAX_MODULES} modules")
        prefixes = {module.module_no: module.prefix for module in STANDARD_MODULES}
        return [
            ModuleSpec(
                module_no=row.module_no,
                prefix=prefixes.get(row.module_no, f"module{row.module_no}"),
                label=row.module_label,
                workbook_name=row.workbook_name,
                data_sheet=row.data_sheet,
                id_column=row.id_column,
            )
            for row in sorted(rows, key=lambda row: row.module_no)
        ]
