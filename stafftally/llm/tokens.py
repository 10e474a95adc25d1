"""Tokenize documents with a pretrained tokenizer and split the token ids into pieces."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stafftally.llm.arrays import lengths_to_offsets, concat_ranges
from stafftally.llm.tables import get_document_texts
from stafftally.llm.tasks import map_partitions, to_binary_array, slice_text_batches
from stafftally.llm.words import word_strings

WORD_CACHE_SIZE = 750_000

# Cached words are rehashed for every batch, so the batch size scales with the cache size.
_BATCH_BYTES_PER_WORD = 11
_WORDS_PER_CALL = 100
_SEPARATOR = "~"
_PROBE_TEXT = "It's 10\n\no'clock,  (they) say.\tYes"


def resolve_tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the file's path in `directory`, falling back to the TOKENIZER_DIR env variable."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("pass the tokenizer's folder, or set TOKENIZER_DIR")
    return os.path.join(directory, file_name)


class _Encoder:
    """Tokenizer wrapper that caches token ids per word if the tokenizer discards whitespace."""

    def __init__(self, definition: str, remembered_words: int):
        self.tokenizer = Tokenizer.from_str(definition)
        self.room = remembered_words
        self.by_word = np.array_equal(
            self._ids(_PROBE_TEXT), self._one_by_one(_PROBE_TEXT.split())[0]
        )
        self.separator_id = self._ids(_SEPARATOR)
        self.words = pa.array([], pa.string())
        self.word_ids, self.word_lengths = self._one_by_one([])

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _one_by_one(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text separately and return the flattened token ids and per-text counts."""
        encoded = list(map(self._ids, texts))
        return np.fromiter(chain(*encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )

    def _in_one_call(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like `_one_by_one`, but encode separator-delimited words in a single tokenizer call.

        Falls back to `_one_by_one` if a word also produces the separator's token id.
        """
        ids = np.array(self._ids(f" {_SEPARATOR} ".join([*words, ""])), np.uint32)
        ends = np.flatnonzero(np.isin(ids, self.separator_id))
        if len(ends) != len(words):
            return self._one_by_one(words)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def encode(self, slices: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text token counts for each slice of texts."""
        if not self.by_word:
            yield from (self._one_by_one(texts.to_pylist()) for texts in slices)
            return
        num_cached, (words, text_offsets) = len(self.words), zip(
            *map(word_strings, slices)
        )
        words = (
            pa.chunked_array([self.words, *words]).dictionary_encode().combine_chunks()
        )
        new_encodings = (
            self._in_one_call(
                words.dictionary.slice(start, _WORDS_PER_CALL).to_pylist()
            )
            for start in range(num_cached, len(words.dictionary), _WORDS_PER_CALL)
        )
        ids, lengths = map(
            np.concatenate, zip((self.word_ids, self.word_lengths), *new_encodings)
        )
        starts = lengths_to_offsets(lengths)
        word_indices = words.indices.to_numpy()[num_cached:]
        self.words, self.word_lengths = (
            words.dictionary[: self.room],
            lengths[: self.room],
        )
        self.word_ids = ids[: starts[len(self.words)]]
        for offsets in text_offsets:
            slice_indices, word_indices = np.split(word_indices, [offsets[-1]])
            counts = lengths[slice_indices]
            yield ids[concat_ranges(starts[slice_indices], counts)], np.diff(
                lengths_to_offsets(counts)[offsets]
            )


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 4096,
    eos_id: int = 1,
    remembered_words: int = WORD_CACHE_SIZE,
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split it into pieces of at most `max_tokens`.

    The columns are `doc_id`, `piece` (zero-based), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32). Only a document's last piece may be short. The
    tokenizer is a `tokenizers` JSON file, which is read on the driver and broadcast.
    `remembered_words` is the word cache size; it trades worker memory for speed and does not
    affect the output.

    A null or empty text produces one piece containing only `eos_id`. Rows with a null id are
    dropped, ids are deduplicated and other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse their copy of a broadcast across tasks, which preserves the encoder's cache.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(batches):
        state = broadcast_state.value
        for batch in slice_text_batches(
            batches, 1 + _BATCH_BYTES_PER_WORD * remembered_words
        ):
            state["encoder"] = state.get("encoder") or _Encoder(
                state["definition"], remembered_words
            )
            slices = list(slice_text_batches([batch]))
            encoded = state["encoder"].encode([chunk["text"] for chunk in slices])
            for chunk, (ids, doc_lengths) in zip(slices, encoded):
                ids = np.insert(ids, np.cumsum(doc_lengths), eos_id).astype("<u4")
                doc_lengths = doc_lengths + 1
                piece_counts = -(-doc_lengths // max_tokens)
                doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
                piece_indices = concat_ranges(0, piece_counts)
                starts = piece_indices * max_tokens
                lengths = np.minimum(doc_lengths[doc_indices] - starts, max_tokens)
                packed_ids = to_binary_array(ids, lengths_to_offsets(lengths))
                yield chunk["doc_id"].take(
                    doc_indices
                ), piece_indices, starts, lengths, packed_ids

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_partitions(get_document_texts(documents), tokenize_partition, schema)
