"""Running counts of owned records and of collaborations."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    count_if,
    explode,
    lit,
)
from pyspark.sql.streaming import DataStreamWriter

from stafftally.functions.counting import sum_aggregates
from stafftally.functions.dates import month_key, report_months
from stafftally.operators import credits
from stafftally.operators.batch_keys import BatchKeys
from stafftally.operators.counts import pivot_to_measures, window_conditions
from stafftally.period import GRACE_DAYS, ReportingPeriod
from stafftally.sinks.versioned import KeyedTable
from stafftally.specs import COLLAB, RECORD_SORT_KEYS
from stafftally.streaming.job import StreamJob, build_idempotent_writer
from stafftally.workspace import materialize


@dataclass(frozen=True)
class OwnerMonthCounts(StreamJob):
    """Counts created and modified records per owner, module and report month.

    Reporting windows overlap, so a date in the grace period at the start of a month also counts
    toward the previous month.
    """

    grace_days: int = GRACE_DAYS

    @property
    def _table(self) -> KeyedTable:
        return self.keyed_table(
            "owner_month_counts",
            "email string, module_no bigint, report_month string, "
            "own_created bigint, own_modified bigint",
            key=("email", "module_no", "report_month"),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        months = {
            f"own_{e}": report_months(e, self.grace_days)
            for e in ("created", "modified")
        }
        counts = (
            credits.filter_owned_records(self.arrivals("module_records"))
            .withColumns(months)
            .withColumn("month", explode(array_union(*months)))
            .groupBy("email", "module_no", "month")
            .agg(*(count_if(array_contains(m, col("month"))).alias(m) for m in months))
            .withColumn("report_month", month_key(col("month")))
            .drop("month")
        )
        return {"owner_month_counts": build_idempotent_writer(counts, self._table)}

    def result(self) -> DataFrame:
        return self._table.read()


@dataclass(frozen=True)
class CollaboratorCounts(StreamJob):
    """Updates the three collaboration measures per email and module as collaborator rows arrive.

    Records and accounts are static tables, sorted at job startup. Each micro-batch prunes them by
    its own keys and increments the stored counts, so the streaming query itself is stateless.
    """

    period: ReportingPeriod = field(default_factory=ReportingPeriod.for_run)

    @property
    def _table(self) -> KeyedTable:
        return self.keyed_table(
            f"collaborator_counts/report_month={self.period.key}",
            "email string, module_no bigint, "
            "collab_created bigint, collab_modified bigint, collab_created_ytd bigint",
            key=("email", "module_no"),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        conditions = window_conditions(self.period)
        count_columns = ["credits", *conditions]
        name_lookup = credits.build_name_lookup(self.tables.read("user_accounts"))
        name_lookup = materialize(name_lookup.orderBy("user_name"), "name-holders")
        weights = credits.record_weights(self.tables.read("module_records"), conditions)
        weights = materialize(weights.orderBy(*RECORD_SORT_KEYS), "record-weights")

        def write_batch(batch: DataFrame, version: int) -> None:
            weighted = credits.with_record_weights(
                batch, BatchKeys.of(batch, *RECORD_SORT_KEYS).narrow(weights)
            )
            credits_by_name = weighted.groupBy("user_name", "module_no").agg(
                *sum_aggregates(count_columns)
            )
            credits_by_name = materialize(credits_by_name, "credits-by-name")
            pruned_lookup = BatchKeys.of(credits_by_name, "user_name").narrow(
                name_lookup
            )
            attributed = credits.attribute_credits_with_lookup(
                credits_by_name, pruned_lookup, count_columns
            )
            attributed = attributed.withColumn("credit_role", lit(COLLAB))
            self._table.add(pivot_to_measures(attributed, self._table.key), version)

        writer = build_idempotent_writer(
            self.arrivals("record_collaborators"), self._table, write_batch
        )
        return {f"collaborator_counts-{self.period.key}": writer}

    def result(self) -> DataFrame:
        return self._table.read()
