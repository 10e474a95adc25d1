"""A bounded-size bitmap filter that drops most non-matching rows before a join."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, expr, getbit, lit, pmod, shiftright, substring

_MAX_BITS = 1 << 26
_BITS_PER_KEY = 4096


@dataclass(frozen=True)
class KeyFilter:
    """A bitmap capped at 8 MB. It has no false negatives; false positives increase as it fills."""

    bits: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key: str, bits_per_key: int = _BITS_PER_KEY) -> Self:
        """Build a filter from a 64-bit hash column. False positive rate: about `1 / bits_per_key`."""
        bit_index = f"pmod({key}, {_MAX_BITS})"
        words = (
            df.groupBy(expr(f"{bit_index} div 64").alias("place"))
            .agg(expr(f"bit_or(shiftleft(1L, int({bit_index} % 64)))").alias("bits"))
            .toArrow()
        )
        bits = np.zeros(
            min(bits_per_key << len(words).bit_length(), _MAX_BITS) // 64, "<i8"
        )
        np.bitwise_or.at(
            bits, words["place"].to_numpy() % len(bits), words["bits"].to_numpy()
        )
        return cls(bits.view(np.uint8))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the key set."""
        bit_index = hashes.view(np.int64) & (8 * len(self.bits) - 1)
        byte_values = self.bits.take(bit_index >> 3)
        candidates = np.flatnonzero(byte_values)
        return candidates[
            (byte_values[candidates] >> (bit_index[candidates] & 7)) & 1 == 1
        ]

    def condition(self, spark: SparkSession, hashes: Column) -> Column:
        """Return `passes` as a Spark predicate. A subquery keeps the bitmap out of plan strings."""
        bitmap = spark.createDataFrame(
            pa.table({"bits": [self.bits.tobytes()]})
        ).scalar()
        bit_index = pmod(hashes, lit(8 * len(self.bits))).cast("int")
        byte = conv(F.hex(substring(bitmap, shiftright(bit_index, 3) + 1, 1)), 16, 10)
        return getbit(byte.cast("int"), bit_index % 8) == 1
