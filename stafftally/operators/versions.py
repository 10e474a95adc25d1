"""Nightly record versions: latest-version selection, version history and count deltas.

Each nightly row holds a record's full state. The latest version is the nightly row with the
greatest exported_at, then arrival_id. It replaces all of that record's rows in the full export.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from stafftally.functions.counting import row_sum, sum_aggregates
from stafftally.functions.dates import in_window, timestamp_ntz_literal
from stafftally.operators.batch_keys import BatchKeys
from stafftally.operators.counts import (
    pivot_to_measures,
    partial_activity_counts,
    staff_totals,
    window_conditions,
)
from stafftally.operators.credits import (
    Exports,
    union_roles,
    attribute_credits_with_lookup,
    filter_with_record_id,
    build_name_lookup,
    filter_owned_records,
)
from stafftally.operators.relational import lookup_join, union_all
from stafftally.period import ReportingPeriod
from stafftally.specs import MEASURE_NAMES, MEASURES, RECORD_KEY, WINDOW_TOTAL_COLUMNS
from stafftally.workspace import materialize

STATE_COLUMNS = ("reported_by_email", "created", "modified")
PRECEDENCE_COLUMNS = ("exported_at", "arrival_id")


def latest_version_agg() -> Column:
    """Return an aggregate that selects the latest nightly row's precedence and state as a struct."""
    return F.max(struct(*PRECEDENCE_COLUMNS, *STATE_COLUMNS))


def get_latest_versions(nightly: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest nightly row for each record within each `group_cols` group."""
    latest = (
        filter_with_record_id(nightly)
        .groupBy(*group_cols, *RECORD_KEY)
        .agg(latest_version_agg().alias("winner"))
    )
    return latest.select(
        *group_cols,
        *RECORD_KEY,
        *(f"winner.{name}" for name in STATE_COLUMNS + PRECEDENCE_COLUMNS),
    )


def arrival_batch_filters(nightly: DataFrame, num_batches: int) -> list[Column]:
    """Return predicates that split the rows into `num_batches` equal intervals of received_at.

    The last interval is open-ended. Returns an empty list for empty input.
    """
    min_received, max_received = nightly.agg(
        F.min("received_at"), F.max("received_at")
    ).first()
    if min_received is None:
        return []
    starts = (
        min_received + (max_received - min_received) * i / num_batches
        for i in range(num_batches)
    )
    start_filters = [
        col("received_at") >= timestamp_ntz_literal(start) for start in starts
    ]
    return [
        *(current & ~following for current, following in pairwise(start_filters)),
        start_filters[-1],
    ]


def build_version_history(
    records: DataFrame, nightly: DataFrame, export_date: date
) -> DataFrame:
    """Build an SCD Type 2 history, with each state valid from its export until the next change.

    `records` is the full export as of `export_date`. Rows are deduplicated by record and export
    before windowing, so each record's partition size is bounded by the number of exports.
    """
    full_export = records.withColumn("exported_at", timestamp_ntz_literal(export_date))
    dedup_agg = F.max(struct("arrival_id", "modified", "created", "reported_by_email"))
    state = struct(*STATE_COLUMNS)
    version_window = Window.partitionBy(*RECORD_KEY).orderBy("valid_from")
    return (
        filter_with_record_id(union_all([full_export, nightly]))
        .groupBy(*RECORD_KEY, col("exported_at").alias("valid_from"))
        .agg(dedup_agg.alias("row"))
        .select(*RECORD_KEY, "valid_from", "row.*")
        .withColumn("unchanged", state.eqNullSafe(lag(state).over(version_window)))
        .filter("NOT unchanged")
        .select(
            *RECORD_KEY,
            row_number().over(version_window).alias("version_no"),
            *STATE_COLUMNS,
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
        )
    )


def compute_counts_as_of(
    records: DataFrame,
    nightly: DataFrame,
    period: ReportingPeriod,
    run_dates: Sequence[date],
) -> DataFrame:
    """Compute point-in-time owner counts as of the start of each run date.

    The full export is aggregated once, by owner and the date each row was first replaced.
    """
    run_date = explode(lit(sorted(set(run_dates))))
    count_exprs = {
        "own_created": count_if(in_window("created", period)),
        "own_modified": count_if(in_window("modified", period)),
        "own_created_ytd": count("*"),
    }
    aggs = [expr.alias(name) for name, expr in count_exprs.items()]
    updates = filter_with_record_id(nightly).withColumn(
        "received", to_date("received_at")
    )
    replacement_dates = updates.groupBy(*RECORD_KEY).agg(
        F.min("received").alias("replaced")
    )
    base_counts = (
        lookup_join(filter_owned_records(records), replacement_dates, RECORD_KEY)
        .groupBy("email", "replaced")
        .agg(*aggs)
        .withColumn("run_date", run_date)
        .filter("replaced IS NULL OR replaced >= run_date")
    )
    prior_updates = updates.withColumn("run_date", run_date).filter(
        "received < run_date"
    )
    update_counts = (
        filter_owned_records(get_latest_versions(prior_updates, "run_date"))
        .groupBy("run_date", "email")
        .agg(*aggs)
    )
    return (
        union_all([base_counts, update_counts])
        .groupBy("run_date", "email")
        .agg(*sum_aggregates(count_exprs))
    )


def compute_count_deltas(
    records: DataFrame,
    collaborators: DataFrame,
    name_lookup: DataFrame,
    replacements: DataFrame,
    period: ReportingPeriod,
) -> DataFrame:
    """Compute count deltas from upserting records, by email and module. Callers must sum the rows.

    `replacements` has one new row per record and should be materialized. Only those records
    and their collaborators are counted: old rows are subtracted and new rows are added.
    `name_lookup` is the output of `build_name_lookup` for the accounts.
    """
    conditions = window_conditions(period)
    count_cols = ["credits", *conditions]
    old_records = lookup_join(
        filter_with_record_id(records),
        replacements.select(*RECORD_KEY),
        RECORD_KEY,
        "left_semi",
    )
    signed_rows = union_all(
        df.select(
            *RECORD_KEY,
            "reported_by_email",
            lit(sign).alias("credits"),
            *(
                when(condition, sign).otherwise(0).alias(name)
                for name, condition in conditions.items()
            ),
        )
        for sign, df in ((-1, old_records), (1, replacements))
    )
    signed_rows = materialize(signed_rows, "replaced-rows")
    owner_deltas = (
        filter_owned_records(signed_rows)
        .groupBy("email", "module_no")
        .agg(*sum_aggregates(count_cols))
    )
    # Cap at zero: collaborators on a previously missing record already have one credit for it.
    record_deltas = signed_rows.groupBy(*RECORD_KEY).agg(
        least(F.sum("credits"), lit(0)).alias("credits"), *sum_aggregates(conditions)
    )
    name_deltas = (
        lookup_join(
            filter_with_record_id(collaborators), record_deltas, RECORD_KEY, "inner"
        )
        .groupBy("user_name", "module_no")
        .agg(*sum_aggregates(count_cols))
    )
    name_deltas = materialize(name_deltas, "changes-by-name")
    collab_deltas = attribute_credits_with_lookup(
        name_deltas,
        BatchKeys.of(name_deltas, "user_name").narrow(name_lookup),
        count_cols,
    )
    return pivot_to_measures(
        union_roles(owner_deltas, collab_deltas), ["email", "module_no"]
    )


def compute_restatement(
    staff: DataFrame, exports: Exports, nightly: DataFrame, period: ReportingPeriod
) -> DataFrame:
    """Return staff rows whose totals change with nightly updates, with before and after zero flags."""
    replacements = materialize(get_latest_versions(nightly), "latest-versions")
    delta_cols = [f"{name}_change" for name in MEASURE_NAMES]
    name_lookup = build_name_lookup(exports.accounts)
    deltas = (
        compute_count_deltas(
            exports.records, exports.collaborators, name_lookup, replacements, period
        )
        .groupBy("email")
        .agg(*sum_aggregates(MEASURE_NAMES))
        .toDF("email", *delta_cols)
        .filter(" OR ".join(f"{name} != 0" for name in delta_cols))
    )
    affected_staff = lookup_join(staff, deltas, ["email"], "inner")
    window_delta_cols = [
        f"{measure.name}_change" for measure in MEASURES if measure.windowed
    ]
    return staff_totals(
        affected_staff, partial_activity_counts(exports, period)
    ).select(
        *affected_staff.columns,
        col("zero_entries").alias("flag_before"),
        (row_sum([*WINDOW_TOTAL_COLUMNS, *window_delta_cols]) == 0).alias("flag_after"),
    )
