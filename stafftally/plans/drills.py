"""Recovery drills: jobs that simulate a restart or replay and must still give correct results."""

from pyspark.sql import DataFrame, SparkSession

from stafftally.plans import nightly, publishing


def publication_with_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `publish_recent_months` with a restart between the second month's totals and emails."""
    return publishing.publish_recent_months(
        spark, data_dir, out_dir, steps_per_attempt=3
    )


def upsert_with_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `records_upsert`, replaying the last batch to exercise idempotency."""
    return nightly.records_upsert(spark, data_dir, out_dir, replay_last=True)


def refresh_with_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run `counts_incremental_refresh`, replaying the last batch to exercise idempotency."""
    return nightly.counts_incremental_refresh(
        spark, data_dir, out_dir, replay_last=True
    )
