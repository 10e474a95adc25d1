"""Validate approximate results against their error bounds or held-out accuracy."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from stafftally import STANDARD_MODULES, ReportingPeriod
from stafftally.operators.estimates import edit_lag_quantiles
from stafftally.operators.profiles import work_profiles
from stafftally.operators.risk import zero_entry_risk
from stafftally.plans import insights
from stafftally.plans.common_sql import CREDITS_CTE, MAY_WINDOW
from stafftally.sources.tables import InputTables
from tests.comparing import assert_matches_sql, collect_sorted, run_sql
from tests.tables import parse_timestamp, make_df, write_tables


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_people_estimate_is_within_five_percent(spark, data_dir):
    exact = run_sql(
        f"""WITH {CREDITS_CTE}
        SELECT module_no, date_trunc('month', created)::DATE AS month,
               count(*), count(DISTINCT email)
        FROM credits WHERE created IS NOT NULL GROUP BY CUBE (module_no, month)""",
        data_dir,
    )
    expected = {
        row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact.fetchall()
    }
    assert {
        row[:3]: row[3]
        for row in collect_sorted(insights.active_people(spark, data_dir))
    } == expected


def test_lag_quantiles_are_within_rank_error(spark, data_dir):
    lags = run_sql(
        """SELECT module_no, (epoch_us(modified) - epoch_us(created)) // 1000000 AS lag
        FROM module_records WHERE record_id IS NOT NULL AND modified > created""",
        data_dir,
    ).df()
    estimated = collect_sorted(insights.edit_lag_quantiles(spark, data_dir))
    assert [row[0] for row in estimated] == [None, *sorted(set(lags.module_no))]
    for module_no, edited_rows, *quantiles in estimated:
        group = lags.lag if module_no is None else lags.lag[lags.module_no == module_no]
        assert edited_rows == len(group)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                (group < value).mean() - 0.002
                <= probability
                <= (group <= value).mean() + 0.002
            )


def area_under_curve(score: pd.Series, outcome: pd.Series) -> float:
    positives = outcome.sum()
    negatives = (~outcome).sum()
    return (score.rank()[outcome].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.fixture(scope="module")
def risks(spark, sample_dir):
    return insights.zero_entry_risk(spark, sample_dir)


def test_risk_covers_everyone_active_before_target_month(risks, sample_dir):
    query = f"""WITH {CREDITS_CTE}
    SELECT email, (DATE '2022-05-01' - max(created) FILTER (created < DATE '2022-05-01'))::INT
               AS idle_days,
           count(*) FILTER (created BETWEEN {MAY_WINDOW}) = 0 AS went_quiet
    FROM credits GROUP BY email HAVING idle_days IS NOT NULL"""
    assert_matches_sql(risks.drop("risk"), query, sample_dir)


def test_risk_outperforms_idle_days_and_base_rate_on_holdout_month(risks):
    scored = pd.DataFrame(risks.collect(), columns=risks.columns)
    labels = scored.went_quiet
    assert scored.risk.between(0, 1).all()
    assert area_under_curve(scored.risk, labels) > area_under_curve(
        scored.idle_days, labels
    )
    assert ((scored.risk - labels) ** 2).mean() < labels.var(ddof=0)


def test_risk_has_no_leakage_from_target_month_onward(spark, sample_dir, risks):
    exports = InputTables(spark, sample_dir).exports()
    prior = exports.records.where("created < '2022-05-01'").withColumn(
        "modified", col("created")
    )
    actual = zero_entry_risk(replace(exports, records=prior), ReportingPeriod(2022, 5))
    expected = dict(collect_sorted(risks, "email", "risk"))
    assert dict(collect_sorted(actual, "email", "risk")) == pytest.approx(
        expected, abs=1e-9
    )


def test_risk_is_fifty_percent_without_history(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, module_records=[(0, 1, "a", parse_timestamp("2022-04-29 23:00"))]
    )
    assert collect_sorted(insights.zero_entry_risk(spark, input_dir)) == [
        ("a", 2, True, 0.5)
    ]


def squared_distances(shares, clusters):
    """Return each row's squared distances to its assigned centroid and the nearest centroid."""
    labels, assigned = np.unique(clusters, return_inverse=True)
    centroids = np.array([shares[clusters == label].mean(axis=0) for label in labels])
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    return distances[np.arange(len(shares)), assigned], distances.min(axis=1)


def test_profiles_converge_with_inertia_at_most_top_module_baseline(spark, sample_dir):
    profiles = insights.staff_work_profiles(spark, sample_dir)
    fractions = ", ".join(
        f"count(*) FILTER (module_no = {n}) / count(*)" for n in range(6)
    )
    query = f"""
    SELECT reported_by_email AS email, count(*) AS record_rows, [{fractions}] AS module_shares
    FROM module_records WHERE record_id IS NOT NULL AND email IS NOT NULL
    GROUP BY email HAVING count(*) >= 10"""
    assert_matches_sql(profiles.drop("profile_no"), query, sample_dir)

    rows = profiles.collect()
    shares = np.array([row.module_shares for row in rows])
    clusters = np.array([row.profile_no for row in rows])
    assigned_dist, nearest_dist = squared_distances(shares, clusters)
    assert set(clusters) == set(range(6))
    assert (assigned_dist <= nearest_dist + 1e-12).mean() >= 0.99
    assert (
        assigned_dist.sum() <= squared_distances(shares, shares.argmax(axis=1))[0].sum()
    )


def test_equal_module_shares_get_same_profile_despite_empty_clusters(spark):
    rows = (
        [(0, 1, "a")] * 10
        + [(0, 1, "b")] * 20
        + [(3, 1, "c")] * 10
        + [(9, 1, "d")] * 10
    )
    records = make_df(
        spark, "module_no int, record_id int, reported_by_email string", rows
    )
    profiles = work_profiles(records, STANDARD_MODULES)
    assert collect_sorted(profiles, "email", "profile_no") == [
        ("a", 0),
        ("b", 0),
        ("c", 3),
    ]


def test_work_profiles_raises_on_non_convergence(spark, sample_dir):
    records = InputTables(spark, sample_dir).read("module_records")
    with pytest.raises(RuntimeError, match="did not settle"):
        work_profiles(records, STANDARD_MODULES, max_passes=1)


def test_lag_quantiles_weight_uneven_partitions_by_row_count(spark):
    lags = spark.range(1, 90_001, 1, 3).union(spark.range(90_001, 100_001, 1, 20))
    start = "timestamp_ntz'2022-01-01'"
    ts_exprs = (
        f"{start} AS created",
        f"{start} + make_dt_interval(0, 0, 0, id) AS modified",
    )
    estimated = edit_lag_quantiles(
        lags.selectExpr("0 AS module_no", "id AS record_id", *ts_exprs)
    )
    for row in collect_sorted(estimated):
        assert row[1] == 100_000 and row[2:] == pytest.approx(
            (50_000, 90_000, 99_000), abs=100
        )
