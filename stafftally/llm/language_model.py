"""Scores whole documents with a gated recurrent language model trained on the corpus itself.

Every training token is counted and trained on once. Tasks train on their own partitions, and their
parameters are averaged after each round. The network predicts the most frequent words. All others
share one class, within which a word's probability is proportional to its smoothed count, so every
text has a normalized probability that is comparable with that of the unigram model.
"""

from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    pmod,
    xxhash64,
)

from stafftally.llm.arrays import lengths_to_offsets
from stafftally.llm.gru import END_TOKEN_ID, GRUConfig, Network, Trainer
from stafftally.llm.tables import stage, stage_with_metrics, get_document_texts
from stafftally.llm.tasks import (
    to_list_array,
    map_partitions,
    sum_vectors,
    slice_text_batches,
)
from stafftally.llm.words import word_strings
from stafftally.operators.relational import lookup_join

SMOOTHING = 0.1

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_BATCH_BYTES = 1 << 24
# Cumulative percentage of training texts processed at each round boundary. Early rounds are
# short, so that hidden units are aligned across tasks before their parameters diverge.
_ROUND_BOUNDARIES = (0, 4, 16, 50, 100)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Only `counts` grows with the corpus, and it remains a DataFrame."""

    counts: DataFrame  # `word` and `count` of all training tokens
    tokens: int
    distinct_tokens: int
    common_words: (
        pa.Array
    )  # the end token, then the most frequent words; sent to each task
    common_counts: np.ndarray
    architecture: GRUConfig
    parameters: np.ndarray | None = None

    @property
    def total_mass(self) -> float:
        """The sum of all smoothed token counts, including one extra entry for unseen words."""
        return self.tokens + SMOOTHING * (self.distinct_tokens + 1)

    def output_masses(self) -> np.ndarray:
        """Return the smoothed count of each network output. Unused outputs are near zero."""
        masses = np.full(self.architecture.rare + 1, 1e-9)
        vocab_masses = self.common_counts[: self.architecture.rare] + SMOOTHING
        masses[: len(vocab_masses)] = vocab_masses
        masses[-1] = max(self.total_mass - vocab_masses.sum(), SMOOTHING)
        return masses


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return a batch's lowercased words and each text's offsets into them."""
    parts = [
        word_strings(pc.ascii_lower(part["text"]))
        for part in slice_text_batches([batch])
    ]
    lengths = np.concatenate([np.diff(offsets) for _, offsets in parts])
    return pa.chunked_array([words for words, _ in parts]), lengths_to_offsets(lengths)


def _lookup_word_ranks(words: pa.ChunkedArray, common_words: pa.Array) -> np.ndarray:
    """Return each word's index in `common_words`, or -1 if absent."""
    return pc.index_in(words, common_words).fill_null(-1).to_numpy()


def _ranks_to_token_ids(ranks: np.ndarray, architecture: GRUConfig) -> np.ndarray:
    return np.where((ranks < 0) | (ranks > architecture.rare), architecture.rare, ranks)


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches):
        for batch in slice_text_batches(batches, 2 * _BATCH_BYTES):
            yield pc.value_counts(_tokenize_batch(batch)[0]).flatten()
            yield [_END_TOKEN], [len(batch)]

    partial_counts = map_partitions(texts, count_partition, "word string, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _get_most_frequent_words(
    counts: DataFrame, min_words: int, max_words: int
) -> pa.Table:
    """Return the top `min_words` words in order, or up to `max_words` if a count cutoff fits.

    The cutoff comes from a histogram, since a large top-N would have to be merged by one task.
    """
    words = counts.filter(col("word") != _END_TOKEN)
    bucket = floor(16 * log2("count"))
    histogram = sorted(words.groupBy(bucket).count().collect(), reverse=True)
    totals = accumulate(size for _, size in histogram)
    cutoffs = [
        row[0]
        for row, total in zip(histogram, totals)
        if min_words <= total <= max_words
    ]
    top_words = words.orderBy(desc("count"), "word").limit(min_words)
    selected = words.filter(bucket >= cutoffs[-1]) if cutoffs else top_words
    return selected.toArrow().sort_by([("count", "descending"), ("word", "ascending")])


def _train_round(
    texts: DataFrame, model: LanguageModel, learning_rate: float
) -> LanguageModel:
    """Train for one pass over the texts, then average task parameters weighted by token count."""
    architecture = model.architecture
    parameters = model.parameters
    common_words = pa.array(model.common_words[: architecture.rare].to_pylist())

    def train_partition(batches):
        trainer = Trainer(Network(architecture, parameters.copy()), learning_rate)
        n_tokens = 0
        for batch in slice_text_batches(batches, _BATCH_BYTES):
            words, offsets = _tokenize_batch(batch)
            ranks = np.insert(
                _lookup_word_ranks(words, common_words), offsets[1:], END_TOKEN_ID
            )
            trainer.learn(_ranks_to_token_ids(ranks, architecture))
            n_tokens += len(ranks)
        if n_tokens:
            yield np.arange(len(parameters) + 1), np.append(
                trainer.network.vector, 1.0
            ) * n_tokens

    sums = sum_vectors(
        map_partitions(texts, train_partition, "place int, value double"),
        len(parameters) + 1,
    )
    if not sums[-1]:
        return model
    return replace(model, parameters=(sums[:-1] / sums[-1]).astype(np.float32))


def train_language_model(
    documents: DataFrame,
    architecture: GRUConfig = GRUConfig(),
    max_common_words: int = 1 << 19,
) -> LanguageModel:
    """Count tokens and train a model on the documents, preprocessed as in `score_documents`.

    Counts for at most `max_common_words` words are sent to each task. Rarer words are looked up
    with a join, so the limit does not affect scores.
    """
    texts = get_document_texts(documents)
    counts, metrics = stage_with_metrics(
        _count_tokens(texts), "token-counts", tokens=F.sum("count"), distinct=count("*")
    )
    top_words = _get_most_frequent_words(counts, architecture.rare, max_common_words)
    model = LanguageModel(
        counts,
        metrics["tokens"] or 0,
        metrics["distinct"],
        pa.concat_arrays(
            [pa.array([_END_TOKEN]), *top_words["word"].cast(pa.string()).chunks]
        ),
        np.append(texts.count(), top_words["count"].to_numpy()),
        architecture,
    )
    network = Network(architecture)
    network.initialise(model.output_masses())
    model = replace(model, parameters=network.vector)
    bucket = pmod(xxhash64("doc_id"), lit(100))
    for start_pct, end_pct in pairwise(_ROUND_BOUNDARIES):
        round_texts = texts.filter((bucket >= start_pct) & (bucket < end_pct))
        model = _train_round(
            round_texts, model, architecture.learning_rate * (1 - start_pct / 100)
        )
    return model


def _compute_partial_scores(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each text's task-local score terms and list the `uncommon` words to look up."""
    architecture = model.architecture
    parameters = model.parameters
    common_words = model.common_words
    # Indexed by rank, with a trailing entry for rank -1.
    log_counts = np.append(np.log10(model.common_counts + SMOOTHING), 0)
    is_known = np.append(model.common_counts > 0, False)

    def score_partition(batches):
        network = Network(architecture, parameters)
        for batch in slice_text_batches(batches, _BATCH_BYTES):
            words, offsets = _tokenize_batch(batch)
            ranks = _lookup_word_ranks(words, common_words)
            uncommon = words.filter(pa.array(ranks < 0)).combine_chunks()
            ranks, offsets = np.insert(
                ranks, offsets[1:], END_TOKEN_ID
            ), offsets + np.arange(len(offsets))
            ids = _ranks_to_token_ids(ranks, architecture)
            is_rare = ids == architecture.rare
            token_log_counts = log_counts[ranks]
            terms = (
                is_known[ranks],
                is_rare,
                token_log_counts,
                np.where(is_rare, token_log_counts, 0),
                ranks < 0,
            )
            *sums, n_uncommon = (np.add.reduceat(term, offsets[:-1]) for term in terms)
            log_likelihoods = network.log_likelihoods(ids, offsets) / np.log(10)
            uncommon_by_doc = to_list_array(uncommon, lengths_to_offsets(n_uncommon))
            yield batch["doc_id"], np.diff(
                offsets
            ), *sums, log_likelihoods, uncommon_by_doc

    schema = """doc_id long, n_tokens long, known long, rare long, log_counts double,
        rare_log_counts double, network double, uncommon array<string>"""
    return map_partitions(texts, score_partition, schema)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per document: `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended.
    `n_known` counts the tokens seen in training. `score` is the model's log10 probability of the
    whole text, and `base_score` is that of a unigram model with additive smoothing.

    A null or blank text has only the end token. Rows without an id are dropped, rows are
    deduplicated by id, and other columns are ignored.
    """
    partial_scores = stage(
        _compute_partial_scores(get_document_texts(documents), model), "partial-scores"
    )
    words = partial_scores.select("doc_id", explode("uncommon").alias("word"))
    log_count = log10(coalesce("count", lit(0)) + SMOOTHING)
    uncommon_stats = lookup_join(words, model.counts, ["word"]).groupBy("doc_id")
    uncommon_stats = uncommon_stats.agg(
        count("count").alias("more_known"), F.sum(log_count).alias("more")
    )
    log_total_mass, log_rare_mass = np.log10(
        [model.total_mass, model.output_masses()[-1]]
    ).tolist()
    unigram_score = col("log_counts") + col("more") - col("n_tokens") * log_total_mass
    rare_word_score = col("rare_log_counts") + col("more") - col("rare") * log_rare_mass
    return (
        partial_scores.join(uncommon_stats, "doc_id", "left")
        .fillna(0, ["more_known", "more"])
        .select(
            "doc_id",
            "n_tokens",
            (col("known") + col("more_known")).alias("n_known"),
            unigram_score.alias("base_score"),
            (col("network") + rare_word_score).alias("score"),
        )
    )
