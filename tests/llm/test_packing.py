import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stafftally.llm import tokens
from stafftally.llm.grouping_ga import Island
from stafftally.llm.jobs import TOKENIZER_FILE
from stafftally.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from stafftally.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tests.comparing import collect_sorted
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, make_edge_case_corpus


def make_triplet_lengths(num_bins: int) -> list[int]:
    """Return lengths that exactly fill `num_bins` bins of size 100, a hard case for best fit."""
    rng = np.random.default_rng(0)
    first = rng.integers(38, 50, num_bins)
    second = rng.integers(25, 31, num_bins)
    return np.concatenate([first, second, 100 - first - second]).tolist()


def make_pieces_df(spark, lengths):
    rows = [(doc_id, 0, length, "stale") for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(
        rows, "doc_id long, piece int, length long, offset string"
    )


def count_sequences(packed_df, capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def test_crossover_produces_valid_packings_and_evolution_beats_best_fit():
    island = Island(np.array(make_triplet_lengths(40)), 100, np.random.default_rng(0))
    population = island.founders(6)
    for _ in range(50):
        bin_loads = island.fills(island.crossover(population[0], population[-1]))
        assert (
            bin_loads.sum() == 4000 and 0 < bin_loads.min() and bin_loads.max() <= 100
        )
    best = island.evolve(population, 6, 300)[0]
    assert (
        island.fewest_bins()
        == 40
        <= best.max() + 1
        < min(p.max() + 1 for p in population)
    )


def test_sharded_packing_is_complete_and_independent_of_partitioning(spark):
    pieces_df = make_pieces_df(spark, make_triplet_lengths(200) + [100] * 7)
    config = EvolutionConfig(shard_pieces=250)
    packed_df = pack_pieces(pieces_df, 100, config)
    assert collect_sorted(packed_df, "doc_id", "length") == collect_sorted(
        pieces_df, "doc_id", "length"
    )
    assert 207 <= count_sequences(packed_df, 100) <= 230
    assert collect_sorted(
        pack_pieces(pieces_df.repartition(5), 100, config)
    ) == collect_sorted(packed_df)


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(make_pieces_df(spark, [5, length]), 100)


@pytest.mark.parametrize("file_name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, file_name):
    texts = [
        "It's 10 o'clock; ΟΔΟΣ é ́x y\x1cz <|endoftext|>a <|ENDOFTEXT|> 'S 'll",
        "a " * 15,
        "a " * 16,
        "　",
        "",
    ]
    path = resolve_tokenizer_path(file_name)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 16)):
            piece = ids[start : start + 16]
            expected.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    assert (
        collect_sorted(tokenize_into_pieces(make_corpus(spark, texts), path, 16))
        == expected
    )


def test_token_ids_are_stable_across_word_cache_evictions():
    tokenizer_json = Path(resolve_tokenizer_path(TOKENIZER_FILE)).read_text(
        encoding="utf-8"
    )
    encoder = tokens._Encoder(tokenizer_json, remembered_words=150)
    rng = random.Random(0)
    characters = "aabSé'1.\u0301\u03a3\u00a0   \n"
    assert encoder.by_word
    for batch_index in range(40):
        alphabet, length = characters + "~" * (batch_index % 2), 120 * (batch_index % 3)
        slices = [
            ["".join(rng.choices(alphabet, k=length * n)) for _ in "ab"]
            for n in (1, 0, 2)
        ]
        for texts, (ids, sizes) in zip(
            slices, encoder.encode(list(map(pa.array, slices)))
        ):
            expected = [encoder.tokenizer.encode(text).ids for text in texts]
            assert (ids.tolist(), sizes.tolist()) == (
                sum(expected, []),
                list(map(len, expected)),
            )


def test_edge_case_documents_round_trip_through_sequences(spark):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_edge_case_corpus(spark), resolve_tokenizer_path(TOKENIZER_FILE)
        )
    )
    sequences = dict(
        collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert len(sequences) == count_sequences(packed_df, 4096)
    restored = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        restored[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    encode = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE)).encode
    assert restored == {
        doc_id: [*encode(text or "").ids, 1] for doc_id, text in EDGE_CASE_TEXTS.items()
    }
