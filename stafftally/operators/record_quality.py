"""Data quality checks for exported records that a report would miss or double-count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import DataType, StringType, TimestampNTZType

from stafftally.functions.counting import sum_aggregates
from stafftally.functions.text import WHITE_SPACE, strip_and_lower, strip
from stafftally.operators.credits import filter_with_record_id, filter_owned_records
from stafftally.operators.relational import lookup_join, salted_lookup_join
from stafftally.specs import RECORD_KEY

# Strings at least as long as a SHA-256 hex digest are compared by hash, to avoid shuffling notes.
_DIGEST_LENGTH = 64


def find_invalid_records(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return rows that fail validation, with all failed rules listed in the `faults` array."""
    duplicate_keys = (
        filter_with_record_id(records).groupBy(*RECORD_KEY).count().filter("count > 1")
    )
    known_emails = accounts.select(
        col("email").alias("reported_by_email"), lit(True).alias("known")
    )
    enriched = salted_lookup_join(
        records, known_emails.distinct(), ["reported_by_email"]
    )
    # Rows with a null id share a few join keys, which are salted like any other hot key.
    enriched = salted_lookup_join(
        enriched, duplicate_keys, RECORD_KEY, sample_from=records
    )
    rules = {
        "no_id": "record_id IS NULL",
        "repeated_key": "count IS NOT NULL",
        "no_owner": "reported_by_email IS NULL",
        "unknown_owner": "reported_by_email IS NOT NULL AND known IS NULL",
        "no_created": "created IS NULL",
        "no_modified": "modified IS NULL",
        "modified_before_created": "modified < created",
    }
    violations = array(
        *(when(expr(condition), name) for name, condition in rules.items())
    )
    invalid_records = enriched.filter(" OR ".join(rules.values()))
    return invalid_records.select(
        *records.columns, array_compact(violations).alias("faults")
    )


def find_duplicate_keys(records: DataFrame, collaborators: DataFrame) -> DataFrame:
    """Return duplicate record keys and the number of extra rows each adds to a report."""
    duplicate_keys = (
        filter_with_record_id(records)
        .groupBy(*RECORD_KEY)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )
    version_counts = (
        lookup_join(filter_with_record_id(records), duplicate_keys, RECORD_KEY, "inner")
        .groupBy(*RECORD_KEY, "row_count")
        .agg(
            expr(
                "count(DISTINCT struct(reported_by_email, created, modified)) AS version_count"
            ),
            count_distinct("reported_by_email").alias("owner_count"),
        )
    )
    collab_counts = collaborators.groupBy(*RECORD_KEY).agg(
        count("*").alias("collaborator_rows")
    )
    return (
        version_counts.join(collab_counts, list(RECORD_KEY), "left")
        .fillna({"collaborator_rows": 0})
        .withColumn("surplus_rows", expr("(row_count - 1) * (1 + collaborator_rows)"))
    )


def find_duplicate_entries(records: DataFrame) -> DataFrame:
    """Find titles entered under multiple record ids with the same owner, module and created date."""
    group_cols = ["module_no", "email", "created_date", "title_key"]
    entries = (
        filter_owned_records(records)
        .filter(col("created").isNotNull() & col("title").rlike(f"[^{WHITE_SPACE}]"))
        .withColumns(
            {"created_date": to_date("created"), "title_key": strip_and_lower("title")}
        )
    )
    # Collect ids only for the few groups that have more than one.
    duplicate_flags = entries.groupBy(group_cols).agg(
        expr("min(record_id) < max(record_id) AS doubled")
    )
    return (
        lookup_join(entries, duplicate_flags.filter("doubled"), group_cols, "left_semi")
        .groupBy(group_cols)
        .agg(sort_array(collect_set("record_id")).alias("record_ids"))
        .selectExpr(
            *group_cols, "bigint(size(record_ids)) AS record_count", "record_ids"
        )
    )


def find_orphan_collaborators(
    collaborators: DataFrame, records: DataFrame, nightly_records: DataFrame
) -> DataFrame:
    """Return collaborator record keys missing from `records`, with their first nightly arrival."""
    record_keys = filter_with_record_id(records).select(*RECORD_KEY).distinct()
    orphans = (
        lookup_join(
            filter_with_record_id(collaborators), record_keys, RECORD_KEY, "left_anti"
        )
        .groupBy(*RECORD_KEY)
        .agg(
            count("*").alias("collaborator_rows"),
            count_distinct("user_name").alias("name_count"),
        )
    )
    first_received = nightly_records.groupBy(*RECORD_KEY).agg(
        F.min("received_at").alias("first_received")
    )
    return orphans.join(first_received, list(RECORD_KEY), "left")


def _to_profile_value(col_name: str, data_type: DataType) -> Column:
    """Convert a column of any type to the common struct schema used for profiling."""
    value = col(col_name)
    fields = {
        "text": lit(None).cast("string"),
        "moment": lit(None).cast("timestamp_ntz"),
        "length": lit(None).cast("int"),
        "padded": lit(None).cast("int"),
    }
    if isinstance(data_type, StringType):
        is_long = octet_length(value) >= _DIGEST_LENGTH
        fields["text"] = when(is_long, sha2(value, 256)).otherwise(value)
        fields["length"] = length(value)
        fields["padded"] = (~strip(value).eqNullSafe(value)).cast("int")
    elif isinstance(data_type, TimestampNTZType):
        fields["moment"] = value
    else:
        fields["text"] = value.cast("string")
    aliased_fields = [field.alias(field_name) for field_name, field in fields.items()]
    return struct(lit(col_name).alias("column_name"), *aliased_fields)


def column_profile(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Profile each non-grouping column per group.

    Reports null and distinct counts, string padding and maximum length, and timestamp range.
    """
    value_structs = [
        _to_profile_value(f.name, f.dataType) for f in df.schema if f.name not in group
    ]
    value_counts = (
        df.select(*group, inline(array(*value_structs)))
        .groupBy(*group, "column_name", "text", "moment")
        .agg(
            count("*").alias("row_count"),
            *sum_aggregates(["padded"]),
            F.max("length").alias("length"),
        )
    )
    is_null = isnull("text") & isnull("moment")
    return value_counts.groupBy(*group, "column_name").agg(
        *sum_aggregates(["row_count"]),
        F.sum(when(is_null, col("row_count")).otherwise(0)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.sum("padded").alias("padded_count"),
        F.max("length").alias("max_length"),
        F.min("moment").alias("earliest"),
        F.max("moment").alias("latest"),
    )
