"""Tests for the query plan properties that determine scalability on a cluster."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, nullif, spark_partition_id

from stafftally import POSITION, STANDARD_MODULES, ReportingPeriod
from stafftally.operators import graphs, scorecards
from stafftally.operators.counts import activity_counts
from stafftally.operators.credits import Exports, aggregate_credits_by
from stafftally.operators.relational import (
    detect_hot_keys,
    lookup_join,
    with_row_number,
    salted_lookup_join,
    full_outer_join_all,
)
from stafftally.parallel import repartition_by_keys
from stafftally.plans import insights, reports
from stafftally.sources import sheets, workbooks
from stafftally.sources.tables import InputTables
from stafftally.workspace import materialize, shared_folder
from tests.comparing import collect_sorted
from tests.tables import make_df

MAY = ReportingPeriod(2022, 5)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_activity_counts_runs_in_jvm_with_column_pruning_and_pushdown(
    spark, sample_dir, plan_of
):
    plan = plan_of(reports.activity_counts(spark, sample_dir), "formatted")
    for unwanted in ("Python", "Arrow", "Cartesian", "NestedLoop", "notes", "title"):
        assert unwanted not in plan
    assert "EqualTo(is_active,1)" in plan and "IsNotNull(record_id)" in plan


def test_more_modules_add_no_joins_or_shuffles(spark, sample_dir, plan_of):
    tables = InputTables(spark, sample_dir)
    operator_counts = set()
    for modules in (STANDARD_MODULES[:1], STANDARD_MODULES):
        per_person = scorecards.aggregate_counts_per_person(
            tables.exports(), modules, MAY
        )
        plan = plan_of(
            scorecards.build_scorecard(
                tables.roster(POSITION), per_person, POSITION, modules
            )
        )
        operator_counts.add(
            (plan.count("Join "), plan.count("Exchange hashpartitioning"))
        )
    assert len(operator_counts) == 1


def test_top_contributors_are_limited_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        insights.top_contributors(spark, sample_dir)
    )


def test_lookup_join_on_aggregate_splits_skewed_partition(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, id, 0) k", "md5(string(id)) v"
    )
    lookup = spark.range(90_000).groupBy(nullif("id", lit(1)).alias("k")).count()
    total = lookup_join(df, lookup, ["k"]).agg(F.sum("count"), F.max("v"))
    assert total.collect()[0][0] == 90_000
    assert "skew=true" in plan_of(total)


def test_salted_lookup_join_distributes_hot_key_and_preserves_results(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(240_000).selectExpr("if(id % 2 = 0, id, NULL) AS k", "id")
    lookup = make_df(spark, "k bigint, v int", [(None, 1), (None, 2), (8, 3), (9, 4)])
    salted = salted_lookup_join(df, lookup, ["k"])
    partition_sizes = [
        row[1] for row in salted.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 360_000 and max(partition_sizes) < 60_000
    assert salted.exceptAll(lookup_join(df, lookup, ["k"])).isEmpty()


def test_duplicate_join_keys_multiply_counts_without_row_explosion(spark):
    df = spark.range(300_000)
    key = ("0L module_no", "1L record_id")
    ts = "timestamp_ntz'2022-05-05'"
    exports = Exports(
        df.selectExpr(*key, "'a' reported_by_email", f"{ts} created", f"{ts} modified"),
        df.selectExpr(*key, "'Ana' user_name"),
        df.selectExpr("'Ana' full_name", "'a' email", "1 is_active"),
    )
    assert collect_sorted(activity_counts(exports, MAY)) == [
        ("a", 0, *[300_000] * 3, *[300_000**3] * 3)
    ]


def test_with_row_number_distributes_identical_rows_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 9000, 1, 8).selectExpr(
        "if(id < 8000, NULL, 1) g", "greatest(id, 7999) v"
    )
    numbered = with_row_number(df, ["g"], ["v"], "place")
    assert len(numbered.inputFiles()) >= 6
    assert collect_sorted(numbered) == [
        *((None, 7999, row_number) for row_number in range(1, 8001)),
        *((1, 7999 + row_number, row_number) for row_number in range(1, 1001)),
    ]


def test_full_outer_join_all_uses_single_shuffle(spark, plan_of):
    tables = [make_df(spark, f"k int, v{n} int", [(None, n), (n, n)]) for n in range(3)]
    combined = full_outer_join_all(tables, ["k"])
    assert plan_of(combined).count("Exchange") == 1
    assert collect_sorted(combined)[:2] == [(None, 0, 1, 2), (0, 0, None, None)]
    with pytest.raises(ValueError, match="share only their keys"):
        full_outer_join_all(tables * 2, ["k"])


def test_caller_session_gets_defaults_only_for_unset_configs(spark):
    session = spark.newSession()
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    session.conf.set("spark.sql.codegen.useIdInClassName", "true")
    assert "RocksDB" not in session.conf.get(provider_key)
    InputTables(session, "anywhere")
    assert "RocksDB" in session.conf.get(provider_key)
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert session.conf.get("spark.sql.codegen.useIdInClassName") == "true"


def test_partition_count_scales_with_workload(spark):
    cores = spark.sparkContext.defaultParallelism
    counts = [
        repartition_by_keys(spark.range(9), "id", tasks=n).rdd.getNumPartitions()
        for n in (0.5, 999.5)
    ]
    assert counts == [cores, 1000]


def test_hot_key_limit_scales_with_shuffle_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "200"})
    is_hot = detect_hot_keys(
        spark.range(150 * 60_000).selectExpr("id % 150 AS k"), ["k"]
    )
    assert spark.range(300).toDF("k").filter(is_hot).count() == 150


def test_graph_iterations_avoid_edge_shuffle_and_hub_skew(spark, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges = spark.range(120_000).selectExpr("if(id % 2 = 0, 0, id) AS id", "id AS to")
    with graphs.pinned(edges) as join_edges:
        joined = join_edges(spark.range(120_000).selectExpr("id", "1 AS score"))
        assert "Exchange" not in plan_of(joined).partition("InMemoryTableScan")[0]
        partition_sizes = [
            row[1]
            for row in joined.groupBy(spark_partition_id()).sum("score").collect()
        ]
    assert sum(partition_sizes) == 120_000 and max(
        partition_sizes
    ) < 1.5 * 120_000 / len(partition_sizes)


def test_records_are_shuffled_once_for_aggregation_and_join(
    spark, configure, sample_dir, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    exports = InputTables(spark, sample_dir).exports()
    plan = plan_of(
        aggregate_credits_by(exports, {"month": month("created")})
    ).splitlines()
    assert sum("Exchange" in line and "record_id" in line for line in plan) == 2


def test_hot_record_key_is_aggregated_before_join(spark):
    df = spark.range(200_000).selectExpr(
        "0L module_no", "if(id < 10, id, 10) record_id"
    )
    exports = Exports(
        df.selectExpr("*", "'a' reported_by_email"),
        df.selectExpr("*", "'Ana' user_name"),
        make_df(
            spark, "full_name string, email string, is_active int", [("Ana", "a", 1)]
        ),
    )
    counts = aggregate_credits_by(exports, {"crowded": col("record_id") == 10})
    expected = [("collab", False, 10), ("collab", True, 199_990**2)]
    assert collect_sorted(counts, "credit_role", "crowded", "credits")[:2] == expected


def test_ingesting_many_workbooks_avoids_shuffling_bytes(
    spark, sample_dir, plan_of, monkeypatch
):
    plans = []

    def materialize_spy(df, *args, **kwargs):
        plans.append(plan_of(df))
        return materialize(df, *args, **kwargs)

    monkeypatch.setattr(workbooks, "materialize", materialize_spy)
    monkeypatch.setattr(workbooks, "_BYTES_PER_TASK", 1)
    files = InputTables(spark, sample_dir).read("export_workbooks")
    superseded = workbooks.superseded_files(files)
    loaded = workbooks.ingest(files, [sheets.ACCOUNT_SHEETS], ignored=superseded)
    assert "file_bytes" in plans[0] and "Exchange" not in plans[0]
    assert "file_bytes" not in plan_of(loaded.tables["accounts"])


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1).coalesce(1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
