"""Prune large stored tables to one batch's keys, so that cost scales with the batch size."""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, ntile

from stafftally.operators.relational import lookup_join

# Maximum number of keys that is safe to broadcast. Larger batches use a regular join.
MAX_BROADCAST_KEYS = 1_000_000
_MAX_KEY_RANGES = 16


@dataclass(frozen=True)
class BatchKeys:
    """Range predicates on a batch's leading key column, plus its keys if they can be broadcast."""

    in_ranges: Column
    keys: DataFrame | None

    @classmethod
    def of(cls, batch: DataFrame, *key: str) -> Self:
        """Extract the keys of `batch`, which should be materialized as it is read again later."""
        leading_col = col(key[0])
        keys = batch.select(*key)
        can_broadcast = keys.count() <= MAX_BROADCAST_KEYS
        bucket = (
            ntile(_MAX_KEY_RANGES).over(Window.orderBy(leading_col))
            if can_broadcast
            else lit(1)
        )
        buckets = keys.withColumn("stretch", bucket).groupBy(
            "stretch", leading_col.isNull()
        )
        range_predicates = [
            leading_col.isNull() if low is None else leading_col.between(low, high)
            for _, _, low, high in buckets.agg(
                F.min(leading_col), F.max(leading_col)
            ).collect()
        ]
        return cls(
            reduce(or_, range_predicates, lit(False)), keys if can_broadcast else None
        )

    def narrow(self, table: DataFrame) -> DataFrame:
        """Filter `table` to a superset of the rows that match the batch's keys.

        The range predicates are pushed down to the scan, enabling data skipping on a table sorted
        by key. A broadcast semi join on the keys, if available, drops the remaining unmatched
        rows before the next shuffle.
        """
        candidates = table.filter(self.in_ranges)
        if self.keys is None:
            return candidates
        return lookup_join(
            candidates, broadcast(self.keys), self.keys.columns, "left_semi"
        )
