"""Predict who will create no records in a reporting window, to target reminders at its start."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    to_date,
)

from stafftally.functions.counting import sum_aggregates
from stafftally.operators.credits import Exports, aggregate_credits_by
from stafftally.period import ReportingPeriod
from stafftally.specs import OWN
from stafftally.workspace import materialize_with_metrics

# Activity features are aggregated over each of these lookbacks before the window starts.
_LOOKBACK_DAYS = (30, 60, 120, 240)

# Light regularisation keeps the fit stable when features are collinear or classes are imbalanced.
_REG_PARAM = 1e-3


def _get_training_periods(
    period: ReportingPeriod, num_periods: int
) -> list[ReportingPeriod]:
    """Return the latest `num_periods` periods whose windows end before `period` starts."""
    latest = period.shifted(-1)
    while latest.end >= period.start:
        latest = latest.shifted(-1)
    return latest.shifted(1 - num_periods).through(latest)


def _build_history_features(
    exports: Exports, periods: Sequence[ReportingPeriod]
) -> DataFrame:
    """Build the features, `idle_days` and the `went_quiet` label per email and window `start`.

    Only emails with activity before the window are included. To avoid data leakage, only creation
    dates are used: a record may have been last modified after the window started.
    """
    windows = [
        struct(lit(p.start).alias("start"), lit(p.end).alias("end")) for p in periods
    ]
    daily_activity = (
        aggregate_credits_by(exports, {"day": to_date("created")})
        .filter("day IS NOT NULL")
        .groupBy("email", "day")
        .agg(
            *sum_aggregates(["credits"]),
            bool_or(col("credit_role") == OWN).alias("owned"),
        )
        .repartition("email")
        .select("*", inline(array(*windows)))
        .withColumn("age", F.expr("if(day < start, datediff(start, day), NULL)"))
    )
    feature_exprs = {
        "idle": "min(age)",
        "tenure": f"least(max(age), {_LOOKBACK_DAYS[-1]})",
    }
    for days in _LOOKBACK_DAYS:
        feature_exprs[f"active_{days}"] = f"count_if(age <= {days})"
        feature_exprs[f"owning_{days}"] = f"count_if(owned AND age <= {days})"
    return (
        daily_activity.groupBy("email", "start")
        .agg(
            F.min("age").alias("idle_days"),
            F.expr("count_if(day BETWEEN start AND end) = 0 AS went_quiet"),
            *(
                F.expr(f"log1p({expr}) AS feature_{name}")
                for name, expr in feature_exprs.items()
            ),
        )
        .filter("idle_days IS NOT NULL")
    )


def zero_entry_risk(
    exports: Exports, period: ReportingPeriod, training_months: int = 4
) -> DataFrame:
    """Predict each previously active email's `risk` of having no new records in the window.

    A logistic regression is trained on earlier windows to predict inactivity from recent activity.
    The returned `went_quiet` is the actual outcome for `period`. It is included for evaluation and
    is never used in training.
    """
    is_training = col("start") < period.start
    features, metrics = materialize_with_metrics(
        _build_history_features(
            exports, [*_get_training_periods(period, training_months), period]
        ),
        "risk-features",
        cases=count_if(is_training),
        quiet=count_if(is_training & col("went_quiet")),
    )
    feature_cols = [name for name in features.columns if name.startswith("feature_")]
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        features
    )
    if 0 < metrics["quiet"] < metrics["cases"]:
        training_data = assembled.filter(is_training).withColumn(
            "label", col("went_quiet").cast("double")
        )
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=_REG_PARAM, predictionCol="risk"
        )
        predictions = estimator.fit(training_data).transform(assembled)
    else:
        # Fall back to the Laplace-smoothed base rate if the training data has fewer than two classes.
        predictions = assembled.withColumn(
            "risk", lit((metrics["quiet"] + 1) / (metrics["cases"] + 2))
        )
    return predictions.filter(~is_training).select(
        "email", "idle_days", "went_quiet", "risk"
    )
