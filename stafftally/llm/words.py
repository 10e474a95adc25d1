"""Split batches of texts into words or terms without allocating a Python object per token."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stafftally.llm.arrays import (
    lengths_to_offsets,
    hash_spans,
    hash_windows,
    concat_ranges,
)

_BMP_CHARS = [chr(code_point) for code_point in range(1 << 16)]
_IS_TERM_CHAR = np.array([char.isalnum() for char in _BMP_CHARS])
_LOWERCASE_TABLE = np.array([ord(char.lower()[0]) for char in _BMP_CHARS], np.uint16)
# Characters outside the BMP are treated as letters and mapped into the unused surrogate range.
_SURROGATES = range(0xD800, 0xE000)
_IS_TERM_CHAR[_SURROGATES] = True


@dataclass(frozen=True)
class Tokens:
    """Token spans for a batch of texts concatenated in `units`."""

    units: np.ndarray  # bytes or code points, in the form used for comparison
    origins: np.ndarray  # start offset of each text in `units`
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # text i has the tokens bounds[i]:bounds[i + 1]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return hash_spans(self.units, self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def grams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first token index and hash of each n-gram. N-grams never span texts."""
        starts = concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - n + 1, 0)
        )
        return starts, hash_windows(hashes, n)[starts]


def _tokens_from_mask(
    units: np.ndarray, text_offsets: np.ndarray, token_mask: np.ndarray
) -> Tokens:
    boundaries = np.flatnonzero(np.diff(token_mask, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Tokens(
        units, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def _encode_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the space-terminated texts as bytes, their offsets and a non-whitespace mask."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    text_offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(padded.buffers()[2], np.uint8, text_offsets[-1])
    return data, text_offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def split_words(texts: pa.Array, lower_case: bool = True) -> Tokens:
    """Split texts on ASCII whitespace into byte spans, lowercasing A-Z by default."""
    return _tokens_from_mask(
        *_encode_utf8(pc.ascii_lower(texts) if lower_case else texts)
    )


def word_strings(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the unmodified words and per-text offsets."""
    data, text_offsets, token_mask = _encode_utf8(texts)
    words = _tokens_from_mask(data, text_offsets, token_mask)
    word_offsets = lengths_to_offsets(words.ends - words.starts).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data[token_mask])]
    return pa.Array.from_buffers(pa.string(), len(words.starts), buffers), words.bounds


def split_terms(texts: pa.Array) -> tuple[Tokens, np.ndarray]:
    """Return lowercased alphanumeric terms and a mask of those that began with a capital.

    Offsets are in code points. A period or comma between digits is part of the term.
    """
    strings = texts.to_pylist()
    code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), np.uint32)
    if code_points.max(initial=0) >= len(_IS_TERM_CHAR):
        surrogates = _SURROGATES.start + code_points % len(_SURROGATES)
        code_points = np.where(
            code_points < len(_IS_TERM_CHAR), code_points, surrogates
        )
    units = _LOWERCASE_TABLE.take(code_points)
    token_mask = _IS_TERM_CHAR.take(code_points)
    digit_indices = np.flatnonzero((units >= ord("0")) & (units <= ord("9")))
    between_digits = digit_indices[:-1][np.diff(digit_indices) == 2] + 1
    token_mask[between_digits[np.isin(units[between_digits], [ord("."), ord(",")])]] = (
        True
    )
    terms = _tokens_from_mask(
        units, lengths_to_offsets([len(string) + 1 for string in strings]), token_mask
    )
    return terms, units[terms.starts] != code_points[terms.starts]
