"""Small test corpora. All texts are synthetic."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row hash key count score kept label lines chunks removed length start end piece word "
    "spans head part block shard offset sequence_id payload identity holder item place"
).split()

LONG = 4
TWIN = 5
OTHER_TWIN = 6
REPEATED = 7
CONFLICTING = 8


def words(num_words: int, seed: int) -> list[str]:
    """Generate random lowercase words that are very unlikely to repeat."""
    rng = random.Random(seed)
    letters = (
        rng.choices(string.ascii_lowercase, k=rng.randint(5, 11))
        for _ in range(num_words)
    )
    return list(map("".join, letters))


def make_text(num_words: int, seed: int, words_per_line: int = 10) -> str:
    """Generate a text of `num_words` random words, split into lines of `words_per_line`."""
    tokens = words(num_words, seed)
    return "\n".join(
        " ".join(tokens[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def make_corpus(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame from an ID-to-text mapping, or from texts numbered from 0."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


EDGE_CASE_TEXTS = {
    -(2**40): "naïve 𝔘nicode İ text\x00here",
    1: None,
    2: "",
    3: " \t\r\n\n ",
    LONG: make_text(30_000, 1) + " " + "x" * 200_000,
    TWIN: make_text(80, 2),
    OTHER_TWIN: make_text(80, 2),
    REPEATED: make_text(70, 3),
    CONFLICTING: "zz the greater text",
}


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Build a corpus of `EDGE_CASE_TEXTS` plus duplicate, conflicting and null-ID rows."""
    duplicate_id_rows = [
        (REPEATED, EDGE_CASE_TEXTS[REPEATED]),
        (CONFLICTING, "a lesser text"),
        (CONFLICTING, None),
    ]
    rows = [
        *EDGE_CASE_TEXTS.items(),
        *duplicate_id_rows,
        (None, EDGE_CASE_TEXTS[TWIN]),
        (None, None),
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    )


def collect_by_id(df: DataFrame, column: str | None = None) -> dict:
    """Collect rows, or their `column` values, keyed by the first column, which must be unique."""
    rows = df.collect()
    by_id = {row[0]: row[column] if column else row for row in rows}
    assert len(by_id) == len(rows)
    return by_id
