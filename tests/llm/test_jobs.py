import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stafftally.llm import jobs, jobs_sql
from stafftally.llm.identifiers import IDENTIFIER_KINDS
from stafftally.llm.tokens import resolve_tokenizer_path
from tests.comparing import assert_matches_sql, run_sql
from tests.llm.corpora import collect_by_id
from tests.llm.test_language_model import reference_unigram_scores
from tests.llm.test_packing import count_sequences
from tests.llm.test_privacy import reference_pii_spans

JOBS = [
    jobs.remove_repeated_passages,
    jobs.group_near_duplicates,
    jobs.pack_sequences,
    jobs.classify_quality,
    jobs.audit_personal_data,
    jobs.search_neighbours,
    jobs.archive_pages,
    jobs.score_likelihood,
    jobs.flag_benchmark_leaks,
    jobs.remove_repeated_lines,
]


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(run_sql("SELECT doc_id, text FROM documents", sample_dir).fetchall())


def held_out(doc_id: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == 0


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path, job):
    for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


def test_near_duplicates_match_sql(spark, sample_dir):
    groups_df = jobs.group_near_duplicates(spark, sample_dir)
    assert_matches_sql(groups_df, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL, sample_dir)


def test_archived_pages_match_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.archive_pages(spark, sample_dir), jobs_sql.ARCHIVED_PAGES_SQL, sample_dir
    )


def test_packing_is_within_one_sequence_of_lower_bound(spark, sample_dir, texts):
    packed_df = jobs.pack_sequences(spark, sample_dir)
    assert (
        count_sequences(packed_df, 4096)
        < packed_df.groupBy().sum("length").first()[0] / 4096 + 2
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER_FILE))
    encodings = dict(zip(texts, tokenizer.encode_batch_fast(list(texts.values()))))
    for row in packed_df.collect():
        token_ids = np.array([*encodings[row.doc_id].ids, 1], "<u4")[
            row.start : row.start + 4096
        ]
        assert (row.length, row.ids_crc32) == (len(token_ids), zlib.crc32(token_ids))


def test_quality_classifier_is_accurate_on_held_out_labels(spark, sample_dir, texts):
    scores = collect_by_id(jobs.classify_quality(spark, sample_dir))
    assert {i: row.held_out for i, row in scores.items()} == {
        i: held_out(i, 5) for i in texts
    }
    labels = run_sql("SELECT doc_id, quality FROM labels", sample_dir).fetchall()
    is_correct = [scores[i].predicted == label for i, label in labels if held_out(i, 5)]
    assert sum(is_correct) / len(is_correct) >= 0.95


def test_pii_audit_reports_counts_by_kind_and_spans(spark, sample_dir, texts):
    report = collect_by_id(jobs.audit_personal_data(spark, sample_dir))
    for doc_id, text in texts.items():
        spans = sorted(reference_pii_spans(text), key=lambda span: span[1])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS]
        digest = hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert report[doc_id][1:6] == (*counts, digest)
        assert set(serialized_spans) <= set(report[doc_id].spans.split(","))


def test_language_model_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir, texts
):
    scores = collect_by_id(jobs.score_likelihood(spark, sample_dir))
    expected = reference_unigram_scores(
        [text for i, text in texts.items() if not held_out(i, 10)], texts
    )
    assert {
        i: (r.n_tokens, r.n_known, r.base_score) for i, r in scores.items()
    } == expected
    num_train_tokens = sum(row.n_tokens for row in scores.values() if not row.held_out)
    assert {row.train_tokens for row in scores.values()} == {num_train_tokens}
    beats_baseline = [
        row.score > row.base_score for row in scores.values() if row.held_out
    ]
    assert sum(beats_baseline) / len(beats_baseline) >= 0.9


def test_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, sample_dir, texts
):
    items = [
        item for (item,) in run_sql("SELECT text FROM benchmark", sample_dir).fetchall()
    ]
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(jobs.flag_benchmark_leaks(spark, sample_dir), "contaminated")
        == expected
    )
