"""A monthly queue of emails, each referencing a stored workbook. A separate mailer sends them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, substr

from stafftally.period import ReportingPeriod
from stafftally.sinks.monthly import MonthlyTable
from stafftally.workspace import qualified_path


@dataclass(frozen=True)
class Outbox:
    """Outbox table `name` in `out_dir`. Attachment paths are relative to `out_dir` for portability."""

    spark: SparkSession
    out_dir: str
    name: str
    period: ReportingPeriod

    @property
    def _table(self) -> MonthlyTable:
        return MonthlyTable(self.spark, f"{self.out_dir}/{self.name}")

    @property
    def _root(self) -> str:
        return qualified_path(self.spark, self.out_dir).rstrip("/") + "/"

    def withdraw(self) -> None:
        """Clear the month's queue so no email references a report that is about to become stale."""
        self._table.clear(self.period)

    def queue(self, messages: DataFrame) -> DataFrame:
        """Overwrite the month's queue with `messages` and return the persisted rows."""
        return self._table.replace(self.period, messages)

    def relative(self, path_column: str) -> Column:
        """Convert a column of fully qualified paths to paths relative to `out_dir`."""
        return substr(path_column, lit(len(self._root) + 1))

    def resolved(self, path_column: str) -> Column:
        """Convert a column of paths relative to `out_dir` to fully qualified paths."""
        return concat(lit(self._root), path_column)
