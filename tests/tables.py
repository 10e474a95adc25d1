"""Build input tables for tests. All names, addresses and malformed values are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stafftally import STANDARD_MODULES
from stafftally.sources.tables import OPTIONAL_COLUMNS, REQUIRED_COLUMNS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
CATALOG = [
    (m.module_no, m.label, m.workbook_name, m.data_sheet, m.id_column)
    for m in STANDARD_MODULES
]
NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
ACUTE = chr(0x301)

# WIDE_LETTER sorts before EMOJI by code point, but after it by UTF-16 code unit.
WIDE_LETTER, EMOJI = chr(0xFF41), chr(0x1F600)


def parse_timestamp(value: str) -> datetime:
    """Parse an ISO 8601 string without a UTC offset into a naive datetime."""
    return datetime.fromisoformat(value)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame via Arrow so that evaluating it requires no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def write_rows(path: Path, table: str, rows) -> None:
    """Write one Parquet file for an input table. Rows may omit trailing optional columns."""
    columns = REQUIRED_COLUMNS[table] | OPTIONAL_COLUMNS.get(table, {})
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(columns, row, strict=False)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write all input tables and return the folder. Omitted tables are empty, except the catalog."""
    rows_by_table.setdefault("module_catalog", CATALOG[::-1])
    for table in REQUIRED_COLUMNS:
        write_rows(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Sample rows from small pools of edge cases so nulls, duplicates and ties often co-occur."""
    rng = random.Random(seed)
    clean_emails = [f"p{i}@example.org" for i in range(24)]
    clean_names = [f"Pat Number{i}" for i in range(24)]
    emails = clean_emails + [
        *(
            None,
            None,
            "",
            " ",
            "P1@Example.org",
            " p2@example.org\t",
            "p3@example.org\x1f",
        ),
        *(
            f"p4@example.org{NO_BREAK_SPACE}",
            f"{WIDE_LETTER}@example.org",
            f"{EMOJI}@example.org",
        ),
        *('"a,b"@example.org', "zoé@example.org", f"zoe{ACUTE}@example.org"),
    ]
    names = clean_names + [
        *(
            None,
            None,
            "",
            "Pat  Number1",
            "pat number2",
            f"{WIDE_SPACE}Pat Number3",
            "Solo",
        ),
        *("Zoé Lund", f"Zoe{ACUTE} Lund", "Pat Nmber4", "Lee Lee"),
    ]
    roster_emails = emails + [f"idle{i}@example.org" for i in range(6)]
    roster_names = [f"Number{i}, Pat" for i in range(8)] + [
        *(
            None,
            "OPEN",
            " NEW ",
            f"N/A{NO_BREAK_SPACE}",
            "Open",
            "TBD",
            " ",
            "=1+1",
            "a<b & c>d",
        ),
        *(
            'Lund, "Zo"',
            "two\r\nlines",
            "bell\x07",
            "_x0041_",
            "back\\",
            WIDE_LETTER,
            EMOJI,
        ),
        "long remark " * 30,
    ]
    units = [None, "0", "00", "2", "007", "7", "10", "9" * 30, "1" + "0" * 30]
    units += ["", "7\n", "12A", "-1"]
    ids = [None, 2**40, -5, *range(25)]
    modules = [0, 0, 0, 1, 2, 4, 5]
    agencies = [1, 1, 1, 2, 3, 2**33]
    boundaries = [
        "04-30 23:59:59.999999",
        "05-01",
        "05-10 23:59:59",
        "05-11",
        "05-31 12:00",
        "06-01",
    ]
    boundaries += [
        "06-10 23:59:59.999999",
        "06-11",
        "06-14 08:00",
        "03-13 01:45",
        "03-13 02:15",
    ]
    timestamps = [
        None,
        parse_timestamp("2019-01-01"),
        parse_timestamp("2021-05-20"),
        parse_timestamp("2021-11-07 01:30"),
        parse_timestamp("2022-01-10"),
    ]
    timestamps += [parse_timestamp(f"2022-{boundary}") for boundary in boundaries]
    timestamps += [
        parse_timestamp("2021-02-03") + timedelta(days=rng.randrange(440))
        for _ in range(70)
    ]
    nightly_timestamps = [
        *timestamps[:20],
        parse_timestamp("2022-07-10 23:59:59"),
        parse_timestamp("2022-07-11"),
    ]
    export_timestamps = [
        parse_timestamp("2022-06-16 02:00"),
        parse_timestamp("2022-06-30"),
        parse_timestamp("2022-07-07"),
        parse_timestamp("2022-07-14 02:00"),
    ]
    delays = [timedelta(hours=hours) for hours in (0, 1, 24, 24.001, 170)]
    titles = [None, "", " ", "Fair", " fair\n", 'a "b", c\\', "x\r\ny"]
    notes = [None, None, "", "n" * 64, "line\n" * 40, "line\n" * 40 + "end"]
    raw_ids = [
        None,
        "",
        "nan",
        " nan",
        "7",
        "007.0",
        "7.00",
        "-7",
        " 8\n",
        str(2**63),
        "1e3",
        "٣",
    ]
    raw_dates = [
        None,
        "N/A",
        " ",
        "2022-05-03",
        "2022-02-29",
        "2024-02-29T23:59:59-05:00",
    ]
    raw_dates += [
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2022-05-03 24:00:00",
        "2022-5-3",
    ]
    raw_dates += [
        "5/3/2022",
        " 05/03/2022 9:07\n",
        "13/1/2022",
        "5/3/22",
        "2022-03-13 02:30:00Z",
    ]

    def sample_rows(count, *pools):
        rows = [tuple(map(rng.choice, pools)) for _ in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    nightly_rows = sample_rows(
        90,
        modules,
        [*ids, 90, 91],
        emails,
        nightly_timestamps,
        nightly_timestamps,
        export_timestamps,
    )
    untyped_rows = sample_rows(
        150, modules, raw_ids, [*emails, "NULL"], raw_dates, raw_dates
    )
    clean_users = zip(clean_names, clean_emails, strict=True)
    return {
        "report_routes": [
            (
                1,
                "_A/B: 100% <Aid> & [Co]'s?",
                None,
                f" x@e.org ,,X@e.org,{WIDE_SPACE}",
                "x@e.org",
            ),
            (2, "Twin", "from@e.org", None, "c@e.org, d@e.org"),
            (2**33, "Twin", "from@e.org", " , ", None),
            (9, "No Staff", "from@e.org", "n@e.org", ""),
        ],
        "position_roster": sample_rows(
            90, agencies, units, [None, "0", "A", "a "], roster_names, roster_emails
        ),
        "person_roster": sample_rows(
            40,
            agencies,
            [None, "Number5", " Lund", "Lee"],
            [None, "Pat", "Lee", ""],
            roster_emails,
        ),
        "user_accounts": [
            *(
                (*user, 1, rng.choice(agencies), rng.choice(timestamps))
                for user in clean_users
            ),
            *sample_rows(
                30, names, emails, [1, 1, 1, 0, 2, None], [None, *agencies], timestamps
            ),
        ],
        "module_records": [
            *sample_rows(
                170, modules, ids, emails, timestamps, timestamps, titles, notes
            ),
            *sample_rows(
                16,
                [0],
                ids,
                clean_emails[:1],
                timestamps[5:7],
                timestamps,
                titles,
                notes,
            ),
        ],
        "record_collaborators": sample_rows(
            260, modules, [*ids, 90, 99], [*names, "Out Sider"]
        ),
        "nightly_records": [
            (*row, i, row[-1] + rng.choice(delays))
            for i, row in enumerate(nightly_rows)
        ],
        "untyped_records": [(i, *row) for i, row in enumerate(untyped_rows)],
    }


def make_skewed_tables() -> dict[str, list[tuple]]:
    """Build the edge-case tables with one shared account frequent enough to be a hot join key."""
    tables = make_edge_case_tables(seed=8)
    record_ids = range(100, 60_100)
    timestamp = parse_timestamp("2022-05-05")
    owners = ["desk@example.org"] * 3 + ["p5@example.org"]
    tables["user_accounts"] += [
        ("Desk", "desk@example.org", 1, 1),
        ("Desk", "p6@example.org", 1),
    ]
    tables["person_roster"] += [
        (agency, "Desk", None, "desk@example.org") for agency in (1, 2)
    ]
    tables["module_records"] += [
        (3, n, owners[n % 4], timestamp, timestamp) for n in record_ids
    ]
    tables["record_collaborators"] += [(3, n, "Desk") for n in record_ids]
    return tables
