"""Parses and validates raw records whose fields arrive as strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnull,
    raise_error,
    struct,
    when,
)

from stafftally.functions.cells import DATE_FORMATS, null_if_token, parse_day, parse_id
from stafftally.functions.text import strip

# IDs that passed through a floating-point column end in '.0'.
ID_PATTERN = r"[0-9]+(?:\.0)?"

_RAW_COLUMNS = ("record_id", "reported_by_email", "created", "modified")


def parse_records(
    raw_df: DataFrame, date_formats: Sequence[str] = DATE_FORMATS, strict: bool = False
) -> DataFrame:
    """Parse each row into typed columns, with a reject_reason naming its first invalid field.

    Invalid values become null and the remaining fields are still parsed. Rejected rows keep
    their raw values in the `original` struct. With `strict`, an invalid date fails the job.
    """
    raw_cols = {name: null_if_token(col("original")[name]) for name in _RAW_COLUMNS}
    parsed_df = raw_df.withColumn("original", struct(*_RAW_COLUMNS)).select(
        "line_id",
        "module_no",
        parse_id(strip(raw_cols["record_id"]), ID_PATTERN).alias("record_id"),
        raw_cols["reported_by_email"].alias("reported_by_email"),
        parse_day(strip(raw_cols["created"]), date_formats).alias("created_date"),
        parse_day(strip(raw_cols["modified"]), date_formats).alias("modified_date"),
        "original",
    )
    is_invalid = {
        "record_id": raw_cols["record_id"].isNotNull() & isnull("record_id"),
        "created": raw_cols["created"].isNotNull() & isnull("created_date"),
        "modified": raw_cols["modified"].isNotNull() & isnull("modified_date"),
    }
    validation_cols = {
        "reject_reason": coalesce(
            *(when(cond, name) for name, cond in is_invalid.items())
        )
    }
    if strict:
        for name in ("created", "modified"):
            message = format_string(
                f"line %d: invalid {name} date '%s'", "line_id", raw_cols[name]
            )
            raise_if_invalid = when(is_invalid[name], raise_error(message))
            validation_cols[f"{name}_date"] = raise_if_invalid.otherwise(
                col(f"{name}_date")
            )
    return parsed_df.withColumns(validation_cols).withColumn(
        "original", when(col("reject_reason").isNotNull(), col("original"))
    )


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rows from `parse_records` that passed validation."""
    return parsed_df.filter("reject_reason IS NULL").drop("original", "reject_reason")


def quarantined_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their raw values and reject_reason."""
    rejected_df = parsed_df.filter("reject_reason IS NOT NULL")
    return rejected_df.select("line_id", "module_no", "original.*", "reject_reason")
