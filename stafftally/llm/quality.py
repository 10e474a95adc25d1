"""Text quality classifier: a linear SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Shapes capture all-caps
text, symbols and repetition in any language. Each binary feature is scaled by its log-count ratio
between the classes. The hinge loss is minimised by dual coordinate descent (Hsieh et al., 2008) in
one task per shard of examples, and the shards' weights are averaged.
"""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, size, xxhash64

from stafftally.llm.arrays import lengths_to_offsets, changes, distinct, mix64
from stafftally.llm.tables import stage, stage_with_metrics, get_document_texts
from stafftally.llm.tasks import (
    to_list_array,
    map_groups,
    map_partitions,
    map_texts,
    sum_vectors,
)
from stafftally.llm.words import split_words

_FAMILY_BITS = 19
_NUM_FEATURES = 2 << _FAMILY_BITS
_WORD_GRAMS, _SHAPE_GRAMS = (1, 2), (1, 2, 3, 5)
_CALIBRATION_FOLDS = 5

# Word-shape lookup table: letters and digits map to their class, other bytes to themselves.
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[0x80:] = ord("a")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the classifier."""

    max_examples: int = 50_000  # maximum number of labelled rows, sampled by id hash
    shard_indicators: int = (
        4_000_000  # target number of n-gram features per training shard
    )
    cost: float = (
        1.0  # SVM C parameter: weight of the hinge loss relative to the L2 penalty
    )
    tolerance: float = 0.05  # convergence threshold on the largest projected gradient
    max_epochs: int = (
        1000  # training raises if it has not converged after this many epochs
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier with a fixed size of 16 MB."""

    ratios: np.ndarray
    weights: np.ndarray  # the last element is the bias
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's signed margin from the decision boundary."""
        products = self.weights[features] * _normalize_features(
            self.ratios, features, offsets
        )
        return (
            np.bincount(_offsets_to_row_indices(offsets), products, len(offsets) - 1)
            + self.weights[-1]
        )


def _offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened feature indices of each text's distinct n-grams, and per-text offsets.

    A word shape encodes the classes of the word's first and last bytes, and whether it repeats
    the previous word.
    """
    words = split_words(texts, lower_case=False)
    hashes = words.hashes()
    text_indices = words.owners()
    first_class = _BYTE_SHAPES[words.units[words.starts]]
    last_class = _BYTE_SHAPES[words.units[words.ends - 1]]
    shapes = mix64(
        first_class << 9 | last_class << 1 | (changes(hashes) | changes(text_indices))
    )
    keys = []
    for family, (tokens, ngram_sizes) in enumerate(
        [(hashes, _WORD_GRAMS), (shapes, _SHAPE_GRAMS)]
    ):
        for n in ngram_sizes:
            starts, ngram_hashes = words.grams(tokens, n)
            feature_ids = (ngram_hashes >> (64 - _FAMILY_BITS)).view(np.int64) + (
                family << _FAMILY_BITS
            )
            keys.append(text_indices[starts] * _NUM_FEATURES + feature_ids)
    text_indices, features = np.divmod(distinct(np.concatenate(keys)), _NUM_FEATURES)
    return features.astype(np.int32), lengths_to_offsets(
        np.bincount(text_indices, minlength=len(texts))
    )


def _normalize_features(
    ratios: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the features' log-count ratios, L2-normalised per text and family (word or shape)."""
    values = ratios[features]
    group_ids = 2 * _offsets_to_row_indices(offsets) + (features >> _FAMILY_BITS)
    return values / np.sqrt(np.bincount(group_ids, values * values) + 1e-12)[group_ids]


def _unpack_features(features: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return features.flatten().to_numpy(), lengths_to_offsets(
        features.value_lengths().to_numpy()
    )


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Return each n-gram's smoothed positive-to-negative log-count ratio, or 0 if it is unseen."""

    def count_features(batches):
        for batch in batches:
            features, offsets = _unpack_features(batch["features"])
            indices = features + np.repeat(
                batch["label"].to_numpy() * _NUM_FEATURES, np.diff(offsets)
            )
            yield np.unique(indices, return_counts=True)

    counts = sum_vectors(
        map_partitions(examples, count_features, "place int, value long"),
        2 * _NUM_FEATURES,
    )
    counts = counts.reshape(2, _NUM_FEATURES)
    ratios = np.zeros(_NUM_FEATURES)
    seen = counts.any(axis=0)
    neg_counts, pos_counts = counts[:, seen] + 1
    ratios[seen] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    num_features: int,
    training: TrainingConfig,
) -> np.ndarray:
    """Fit a linear SVM on sparse rows and return `num_features` weights followed by the bias."""
    weights = np.zeros(num_features + 1)
    duals = np.zeros(len(rows))
    hessian_diag = [values @ values + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(training.max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            indices, values = rows[i]
            gradient = signs[i] * (weights[indices] @ values + weights[-1]) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), training.cost)
            if step := (dual - duals[i]) * signs[i]:
                weights[indices] += step * values
                weights[-1] += step
                duals[i], max_gradient = dual, max(max_gradient, abs(gradient))
        if max_gradient <= training.tolerance:
            return weights
    raise RuntimeError(
        f"coordinate descent did not converge in {training.max_epochs} epochs"
    )


def _fit_weights(
    examples: DataFrame, ratios: np.ndarray, num_shards: int, training: TrainingConfig
):
    def fit_shard(shard: pa.Table):
        shard = shard.sort_by("doc_id")
        features, offsets = _unpack_features(shard["features"].combine_chunks())
        row_features = [features[start:end] for start, end in pairwise(offsets)]
        rows = [
            (ids, _normalize_features(ratios, ids, np.array([0, len(ids)])))
            for ids in row_features
        ]
        signs = 2.0 * shard["label"].to_numpy() - 1
        weights = dual_coordinate_descent(rows, signs, _NUM_FEATURES, training)
        scaled_weights = np.append(weights, 1) * len(rows)
        return np.flatnonzero(scaled_weights), scaled_weights[scaled_weights != 0]

    sharded = examples.withColumn("shard", pmod(F.hash("doc_id"), lit(num_shards)))
    sharded = sharded.repartition(num_shards, "shard")
    shard_weights = map_groups(sharded, ["shard"], fit_shard, "place int, value double")
    sums = sum_vectors(shard_weights, _NUM_FEATURES + 2)
    return sums[:-1] / max(sums[-1], 1)


def _calibrate_model(model: QualityModel, examples: DataFrame) -> QualityModel:
    """Fit Platt scaling (Platt, 1999) on held-out examples, regularised towards a prior."""

    def compute_margins(batches):
        for batch in batches:
            for start in range(0, len(batch), 256):
                chunk = batch.slice(start, 256)
                yield model.margins(*_unpack_features(chunk["features"])), chunk[
                    "label"
                ]

    margins = map_partitions(
        examples, compute_margins, "margin double, label int"
    ).toArrow()
    inputs = np.stack([margins["margin"].to_numpy(), np.ones(len(margins))], axis=1)
    labels = margins["label"].to_numpy()
    prior = np.array([3.0, 0.0])
    # Use an upper bound on the Hessian so that an update never overshoots.
    coefs = prior
    inv_hessian = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    for _ in range(500):
        coefs = coefs - inv_hessian @ (
            inputs.T @ (_sigmoid(inputs @ coefs) - labels) + coefs - prior
        )
    return replace(model, slope=coefs[0], intercept=coefs[1])


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on documents whose `label_col` is 0 or 1, using their full text as the only input.

    Other labels are ignored, and an id with both labels counts as 0. With no examples, every text
    scores 0.5. Ids and null texts are handled as in `score_quality`.
    """

    def extract_features(batch: pa.RecordBatch):
        return (
            batch["doc_id"],
            batch["label"],
            to_list_array(*extract_ngram_features(batch["text"])),
        )

    texts = get_document_texts(documents)
    valid_labels = labels.filter(col(label_col).isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min(label_col).cast("int").alias("label")).join(
        texts, "doc_id", "left_semi"
    )
    sample = stage(
        valid_labels.orderBy(xxhash64("doc_id")).limit(training.max_examples), "labels"
    )
    labelled = texts.join(broadcast(sample), "doc_id")
    examples, metrics = stage_with_metrics(
        map_texts(
            labelled, extract_features, "doc_id long, label int, features array<int>"
        ),
        "examples",
        indicators=F.sum(size("features")),
    )
    is_holdout = pmod(xxhash64("doc_id"), lit(_CALIBRATION_FOLDS)) == 0
    ratios = _log_count_ratios(examples.filter(~is_holdout))
    num_shards = (metrics["indicators"] or 0) // training.shard_indicators + 1
    weights = _fit_weights(examples.filter(~is_holdout), ratios, num_shards, training)
    return _calibrate_model(QualityModel(ratios, weights), examples.filter(is_holdout))


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return `doc_id`, `score` (the probability of label 1) and `predicted` for each document.

    `predicted` is 1 when `score >= threshold`. Null and blank texts have no n-grams, so they are
    scored on the bias alone. Rows with a null id are dropped, ids are deduplicated and other
    columns are ignored.
    """

    def score_batch(batch: pa.RecordBatch):
        margins = model.margins(*extract_ngram_features(batch["text"]))
        return batch["doc_id"], _sigmoid(model.slope * margins + model.intercept)

    scores = map_texts(
        get_document_texts(documents), score_batch, "doc_id long, score double"
    )
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))
