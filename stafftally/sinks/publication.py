"""Publish staff totals for a single month, or for several months in a resumable run."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from stafftally.functions.counting import row_sum
from stafftally.operators.backfill import staff_totals_by_month
from stafftally.operators.counts import partial_activity_counts, staff_totals
from stafftally.operators.credits import Exports
from stafftally.operators.delivery import build_mail_messages
from stafftally.period import ReportingPeriod
from stafftally.sinks.versioned import KeyedTable
from stafftally.sinks.monthly import MonthlyTable
from stafftally.sources.tables import InputTables
from stafftally.specs import WINDOW_TOTAL_COLUMNS
from stafftally.workspace import materialize

# Each month's steps in execution order, named after their output tables.
TOTALS_STEP = "staff_totals"
OUTBOX_STEP = "outbox"


def publish_totals(
    table: MonthlyTable, staff: DataFrame, exports: Exports, period: ReportingPeriod
) -> DataFrame:
    """Compute one month's totals for every staff row and overwrite that partition of `table`."""
    totals = staff_totals(
        staff.select("agency_id", "email"), partial_activity_counts(exports, period)
    )
    return table.replace(period, totals)


@dataclass(frozen=True)
class MonthlyPublisher:
    """Writes each month's staff totals and then queues its emails.

    Each step overwrites its month's partition and is checkpointed in a ledger only afterwards.
    Partial output from an interrupted step is therefore never read, and is overwritten on retry.
    """

    tables: InputTables
    out_dir: str

    @property
    def _ledger(self) -> KeyedTable:
        schema = "report_month string, step string"
        key_columns = ("report_month", "step")
        return KeyedTable(
            self.tables.spark, f"{self.out_dir}/finished_steps", schema, key_columns
        )

    def _output(self, step: str) -> MonthlyTable:
        return MonthlyTable(self.tables.spark, f"{self.out_dir}/{step}")

    def _finished(self) -> set[tuple[str, str]]:
        """Collect the completed (report_month, step) pairs; there are at most two per month."""
        return set(map(tuple, self._ledger.read().collect()))

    def run(
        self, periods: Sequence[ReportingPeriod], max_steps: int | None = None
    ) -> int:
        """Run up to `max_steps` pending steps in order and return the number executed."""
        completed_steps = self._finished()
        steps = [
            (period, step) for period in periods for step in (TOTALS_STEP, OUTBOX_STEP)
        ]
        pending_steps = [
            (period, step)
            for period, step in steps
            if (period.key, step) not in completed_steps
        ]
        pending_steps = pending_steps[:max_steps]
        periods_to_aggregate = [
            period for period, step in pending_steps if step == TOTALS_STEP
        ]
        totals = self._count(periods_to_aggregate) if periods_to_aggregate else None
        for period, step in pending_steps:
            if step == TOTALS_STEP:
                output_df = totals.filter(col("report_month") == period.key)
            else:
                output_df = self._mails(period)
            self._output(step).replace(period, output_df)
            ledger_entry = self.tables.spark.sql(
                "SELECT ? AS report_month, ? AS step", [period.key, step]
            )
            self._ledger.upsert(ledger_entry)
        return len(pending_steps)

    def read(self, step: str) -> DataFrame:
        """Read a step's output for the months in which it completed."""
        completed_months = self._ledger.read().filter(col("step") == step)
        return (
            self._output(step)
            .read()
            .join(completed_months, "report_month", "left_semi")
        )

    def summary(self) -> DataFrame:
        """Return staff_rows, flagged_rows, window_entries and queued_mails per month and agency."""
        group_keys = ["report_month", "agency_id"]
        queued_counts = (
            self.read(OUTBOX_STEP)
            .groupBy(group_keys)
            .agg(count("*").alias("queued_mails"))
        )
        return (
            self.read(TOTALS_STEP)
            .groupBy(group_keys)
            .agg(
                count("*").alias("staff_rows"),
                count_if("zero_entries").alias("flagged_rows"),
                F.sum(row_sum(WINDOW_TOTAL_COLUMNS)).alias("window_entries"),
            )
            .join(queued_counts, group_keys, "left")
            .fillna({"queued_mails": 0})
        )

    def _count(self, periods: Sequence[ReportingPeriod]) -> DataFrame:
        staff = self.tables.staff().select("agency_id", "email")
        totals = staff_totals_by_month(staff, self.tables.exports(), periods)
        return materialize(totals, "staff-totals", partition_by=["report_month"])

    def _mails(self, period: ReportingPeriod) -> DataFrame:
        published_agencies = (
            self._output(TOTALS_STEP).read_month(period).select("agency_id").distinct()
        )
        return build_mail_messages(
            self.tables.read("report_routes").join(published_agencies, "agency_id"),
            period,
        )
