import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from stafftally.llm.tables import stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    OTHER_TWIN,
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    make_text,
)
from tests.llm.test_packing import count_sequences
from tests.llm.test_quality import make_corrupted_text

BENCHMARK_ITEM = make_text(20, 999, 20)


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = [(doc_id, doc_id % 2) for doc_id in range(100, 160)]
    tables = {
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def get_dropped_ids_by_stage(spark, docs_df, data_dir, doc_ids):
    """Run the pipeline and return the IDs dropped by each stage and the final stage's input."""
    dropped_ids, columns = [], docs_df.columns
    for name, stage_fn in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        input_df, docs_df = docs_df, stage(stage_fn(spark, docs_df, data_dir), "stage")
        remaining_ids = {row.doc_id for row in docs_df.select("doc_id").collect()}
        dropped_ids.append(doc_ids - remaining_ids)
        doc_ids = remaining_ids
    assert count_sequences(docs_df, 4096)
    return dropped_ids, input_df


def test_each_stage_drops_or_trims_expected_documents(spark, data_dir):
    texts = {
        i: make_text(40, i) if i % 2 else make_corrupted_text(i)
        for i in range(100, 160)
    }
    one_line = make_text(100, 1, 100)
    block = make_text(300, 2)
    texts |= {1: block, 2: block, 3: f"{make_text(900, 3)}\n{block}"}
    texts |= {4: one_line, 5: f"{one_line} more"}
    texts |= {6: f"{make_text(40, 6)} {BENCHMARK_ITEM}", 7: make_corrupted_text(7)}
    docs_df = make_corpus(spark, texts).withColumn(
        "n_chars", length("text").cast("long")
    )
    dropped_ids, cleaned_df = get_dropped_ids_by_stage(
        spark, docs_df, data_dir, set(texts)
    )
    assert dropped_ids == [{7, *range(100, 160, 2)}, {2}, {5}, {6}, set()]
    trimmed_doc = collect_by_id(cleaned_df)[3]
    assert trimmed_doc.n_chars == len(trimmed_doc.text) < len(texts[3])


def test_drops_only_the_duplicate_from_edge_case_corpus(spark, data_dir):
    dropped_ids, _ = get_dropped_ids_by_stage(
        spark, make_edge_case_corpus(spark), data_dir, set(EDGE_CASE_TEXTS)
    )
    assert dropped_ids == [set(), {OTHER_TWIN}, set(), set(), set()]


def test_empty_corpus_produces_empty_packing_plan(spark, data_dir):
    make_corpus(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
