"""Estimate which of a table's values and rows benefit from partial aggregation before a shuffle.

*Common* values are the heavy hitters, plus all values of a low-cardinality key. They fit in a task's memory, and
pre-aggregating them reduces shuffle size and skew. Other values would fill that memory for little gain, so they are
better passed through `repartition_by_size` first. The estimates only select the strategy and never affect results.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.names import quoted_columns, quoted
from reelwise.operators import spreading

# A sketch of this size finds every value that occurs in at least 0.5% of the rows.
MAX_SKETCH_ITEMS = 1_000


class FrequencyStats:
    """A table's exact `size` and `null_counts`, plus per-key frequency sketches, computed in one fixed-memory scan.

    A key is either a single column or all `columns` in order.
    """

    def __init__(self, rows: DataFrame):
        self.columns = rows.columns
        # Maps cannot be hashed, and strings that are equal under a collation may hash differently.
        self._hashable = {
            name
            for name, data_type in rows.dtypes
            if not re.search("map<|collate", data_type)
        }
        self._values_per_task = spreading.ROWS_PER_TASK / len(rows.columns)
        keys = [*[(name,) for name in rows.columns], tuple(rows.columns)]
        null_flags = {
            f"null_{index}": F.isnull(name)
            for index, name in enumerate(quoted_columns(rows))
        }
        hashes = {f"hash_{index}": self._hash(key) for index, key in enumerate(keys)}
        hashed = rows.select(
            [column.alias(name) for name, column in (null_flags | hashes).items()]
        )
        stats = hashed.agg(
            F.count("*"),
            F.array(*map(F.count_if, null_flags)),
            F.array(*map(_frequency_sketch, hashes)),
        )
        self.size, null_counts, sketches = stats.first()
        self.null_counts = dict(zip(rows.columns, null_counts, strict=True))
        self._sketches = dict(zip(keys, sketches, strict=True))

    def has_few_values(self, *key: str) -> bool:
        """Return whether the key's cardinality is low enough for all its values to be common."""
        return self._sketches[key].distinct <= self._values_per_task

    def is_common(self, *key: str) -> Column:
        """Return a predicate for rows whose key value is common. Equal values always get the same result."""
        if self.has_few_values(*key):
            return F.lit(True)
        hot_hashes = [
            key_hash
            for key_hash, count in self._sketches[key].top
            if count > self._values_per_task
        ]
        return self._hash(key).isin(hot_hashes)

    def _hash(self, key: tuple[str, ...]) -> Column:
        hashable_columns = [quoted(name) for name in key if name in self._hashable]
        return F.xxhash64(*hashable_columns or [F.lit(0)])


def _frequency_sketch(name: str) -> Column:
    top_k = F.call_function(
        "approx_top_k", F.col(name), F.lit(MAX_SKETCH_ITEMS), F.lit(MAX_SKETCH_ITEMS)
    )
    return F.struct(
        F.approx_count_distinct(name, rsd=0.1).alias("distinct"), top_k.alias("top")
    )
