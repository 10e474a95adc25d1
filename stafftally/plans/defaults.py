"""Default job parameters, used when the caller provides only the input directory."""

from datetime import date

from pyspark.sql import SparkSession

from stafftally.period import ReportingPeriod
from stafftally.workspace import new_folder

# A fixed date keeps runs reproducible. The CLI passes today's date as run_date instead,
# and requires an explicit export_date.
RUN_DATE = date(2022, 6, 15)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if set, otherwise a new directory under the cluster's shared directory."""
    return out_dir or new_folder(spark, "output")


def recent_periods(run_date: date, num_months: int = 12) -> list[ReportingPeriod]:
    """Return `num_months` reporting periods, ending with the one a run on `run_date` covers."""
    last_period = ReportingPeriod.for_run(run_date)
    return last_period.shifted(1 - num_months).through(last_period)
