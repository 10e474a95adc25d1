import numpy as np
import pytest

from stafftally.llm.quality import (
    TrainingConfig,
    dual_coordinate_descent,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TWIN,
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    with_conflicting_columns,
    words,
)


def make_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted test text, using one of three corruption patterns."""
    clean_words = words(40, seed)
    variants = (
        [w.upper() + "!!" for w in clean_words],
        [w + " |" for w in clean_words],
        [clean_words[0]] * 40,
    )
    return " ".join(variants[seed % 3])


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def test_coordinate_descent_converges_to_optimum_or_raises():
    features = [(np.array([0]), np.array([value])) for value in (1.0, 3.0, -1.0, -2.0)]
    labels = np.array([1.0, 1, -1, -1])
    weights = dual_coordinate_descent(
        features, labels, 1, TrainingConfig(cost=10, tolerance=1e-9)
    )
    assert weights == pytest.approx([1, 0], abs=1e-6)
    with pytest.raises(RuntimeError, match="did not converge"):
        dual_coordinate_descent(features, labels, 1, TrainingConfig(max_epochs=1))


@pytest.mark.parametrize(
    "training",
    [TrainingConfig(), TrainingConfig(max_examples=90, shard_indicators=2500)],
)
def test_classifies_held_out_documents_using_full_text(spark, training):
    texts = [
        " ".join(words(40, n)) if n % 2 else make_corrupted_text(n) for n in range(300)
    ]
    texts.append(" ".join(words(2000, 0)))
    texts.append(f"{texts[-1]} {make_corrupted_text(0)}")
    docs_df = make_corpus(spark, texts)
    labels_df = make_labels_df(spark, ((i, i % 2) for i in range(200)))
    model = fit_quality_model(docs_df, labels_df, training=training)
    scores = collect_by_id(score_quality(docs_df, model))
    assert [scores[doc_id].predicted for doc_id in range(200, 300)] == [0, 1] * 50
    assert scores[301].score < scores[300].score


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = make_edge_case_corpus(spark)
    invalid_labels = [(2, 1), (3, None), (None, 1), (99, 7)]
    labels_df = make_labels_df(spark, [(1, 0), (2, 0), (4, 1), (5, 1), *invalid_labels])
    model = fit_quality_model(docs_df, with_conflicting_columns(labels_df))
    scores = collect_by_id(score_quality(docs_df, model), "score")
    assert scores.keys() == EDGE_CASE_TEXTS.keys()
    assert (
        0 < scores[1] == scores[2] == scores[3] < scores[TWIN] == scores[TWIN + 1] < 1
    )


def test_model_trained_without_labels_accepts_all_documents(spark):
    docs_df = make_corpus(spark, ["some text", None])
    scores_df = score_quality(
        docs_df, fit_quality_model(docs_df, make_labels_df(spark, []))
    )
    assert collect_by_id(scores_df) == {0: (0, 0.5, 1), 1: (1, 0.5, 1)}
