"""Skew-aware joins between large fact tables and lookup tables with few rows per key.

A single user, a single movie or the null key can account for a third of all ratings. A shuffle join
would send those rows to one task, and AQE skew join handling does not apply when the other side
ends in an aggregation, as most lookups here do. The join strategy therefore depends on lookup size:

* A small lookup is broadcast, so the fact table is not shuffled at all.
* A large lookup uses a single shuffle join that salts only the hot keys, spreading each across
  tasks in proportion to its row count.

Salting is deterministic, so a retried task produces the same rows.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from reelwise.functions.names import quoted_columns, quoted, unique_column_name
from reelwise.functions.numbers import bit_mask
from reelwise.operators import spreading
from reelwise.scratch import materialize
from reelwise.session import core_count, max_shuffle_partitions

BROADCAST_BYTES = 32 * 2**20

# Target number of salt buckets (slices) per task. Many small buckets even out hash partitioning imbalance.
SLICES_PER_TASK = 32

_WORD_BYTES = 8


class Lookup:
    """A lookup table that is materialized and sized once, then reused across joins.

    Set `stored` to skip materialization when the rows are already backed by files or a checkpoint.
    """

    def __init__(self, rows: DataFrame, stored: bool = False):
        self.rows = rows if stored else materialize(rows)
        # Coalesce so that a small shuffle output does not launch one task per shuffle partition on every read.
        self._gathered = self.rows.coalesce(core_count(rows.sparkSession))
        self._is_small = _fits_broadcast(self._gathered)

    @property
    def hinted(self) -> DataFrame:
        """The lookup, with a broadcast hint if it is small. Sufficient when the other side has unique join keys."""
        return F.broadcast(self._gathered) if self._is_small else self.rows

    def join(
        self,
        facts: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        skewed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Join `facts` to this lookup. Supports inner, left, left_semi and left_anti joins.

        If `facts` is expensive to compute, pass the source table of its join keys as
        `skewed_like` to detect the hot keys from that table instead.
        """
        keys = [on] if isinstance(on, str) else list(on)
        if self._is_small:
            return facts.join(self.hinted, keys, how)

        salt_col = unique_column_name("salt", facts, self.rows)
        hot_keys = _HotKeys(facts if skewed_like is None else skewed_like, keys)
        salted = hot_keys.with_slices(facts, salt_col).withColumn(
            salt_col, F.pmod(_row_hash(facts), F.col(salt_col))
        )
        replicated = hot_keys.with_slices(self.rows, salt_col)
        replicated = replicated.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), F.col(salt_col) - 1))
        )
        if hot_keys.total > spreading.ROWS_PER_TASK:
            # Spark would reshuffle both sides if they had fewer than the configured number of shuffle partitions.
            size = max(
                hot_keys.total,
                max_shuffle_partitions(facts.sparkSession) * spreading.ROWS_PER_TASK,
            )
            salted, replicated = (
                spreading.repartition_by_size(df, *keys, salt_col, size=size)
                for df in (salted, replicated)
            )
        return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)

    def screen(self, facts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Pre-filter `facts` to drop most unmatched rows before a semi join shuffles them.

        A large lookup's keys are broadcast as a Bloom filter, stored as a table of 64-bit words. Small lookups skip this.
        """
        if self._is_small:
            return facts
        key_hash = F.xxhash64(
            *[F.col(key).try_cast(facts.schema[key].dataType) for key in keys]
        )
        word_index = F.pmod(
            F.shiftright(key_hash, 12), max(1, BROADCAST_BYTES // (4 * _WORD_BYTES))
        )
        mask = bit_mask(key_hash).bitwiseOR(bit_mask(F.shiftright(key_hash, 6)))
        word_col = unique_column_name("word", facts)
        bits_col = unique_column_name("bits", facts)
        bloom_filter = materialize(
            self.rows.groupBy(word_index.alias(word_col)).agg(
                F.bit_or(mask).alias(bits_col)
            )
        )
        might_contain = (word_index == F.col(word_col)) & (
            F.col(bits_col).bitwiseAND(mask) == mask
        )
        return facts.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts`, whose join keys may be skewed, to a single-use `lookup`."""
    return Lookup(lookup).join(facts, on, how)


def semi_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows of `facts` whose join key exists in `lookup`."""
    keys = [on] if isinstance(on, str) else list(on)
    return join_lookup(facts, lookup.select(keys).distinct(), keys, "left_semi").select(
        quoted_columns(facts)
    )


def anti_join(rows: DataFrame, facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the `rows` with no match in the much larger `facts`. Join keys must be unique in `rows`.

    An anti join cannot broadcast its left side, so `facts` is first filtered to the keys in `rows`.
    """
    keys, candidates = list(on), Lookup(rows)
    matched_keys = candidates.join(facts.select(keys), keys, "left_semi").distinct()
    return candidates.rows.join(matched_keys, keys, "left_anti")


def flag_key_exists(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    flag_col: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether each row's key exists in `table`."""
    key_lookup = Lookup(table.select(key).distinct().withColumn(flag_col, F.lit(True)))
    return key_lookup.join(facts, key, "left", skewed_like).select(
        *facts.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )


class _HotKeys:
    """Join keys with more rows than fit in one salt bucket. There are always fewer hot keys than buckets.

    Keys are counted in a single pass over the key columns only. Counting by hash also covers null keys.
    """

    def __init__(self, table: DataFrame, keys: list[str]):
        self._hash = F.xxhash64(
            *[F.col(key).cast(table.schema[key].dataType) for key in keys]
        )
        num_buckets = SLICES_PER_TASK * max_shuffle_partitions(table.sparkSession)
        key_counts = table.select(self._hash.alias("key")).rollup("key").count()
        top_counts = dict(
            key_counts.orderBy(F.desc("count"), "key").limit(num_buckets).collect()
        )
        self.total = top_counts.pop(None, 0)
        rows_per_bucket = self.total / num_buckets
        # Round bucket counts up to powers of two so the keys group into a few IN lists of literals.
        self._by_slices = defaultdict(list)
        for key_hash, count in top_counts.items():
            if count > rows_per_bucket:
                self._by_slices[
                    2 ** math.ceil(math.log2(count / rows_per_bucket))
                ].append(f"{key_hash}L")

    def with_slices(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a column `name` with the number of salt buckets for each row's key."""
        num_buckets = F.lit(1)
        for count, key_hashes in self._by_slices.items():
            num_buckets = F.when(
                F.expr(f"{quoted(name)} IN ({', '.join(key_hashes)})"), count
            ).otherwise(num_buckets)
        return rows.withColumn(name, self._hash).withColumn(name, num_buckets)


def _row_hash(rows: DataFrame) -> Column:
    """Hash the numeric and string columns, plus the partition ID to spread duplicates from different partitions."""
    hash_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, NumericType | StringType)
    ]
    return F.hash(F.spark_partition_id(), *map(quoted, hash_cols))


def _fits_broadcast(rows: DataFrame) -> bool:
    estimated_bytes = rows.agg(
        F.sum(_estimate_value_bytes(F.struct("*"), rows.schema))
    ).first()[0]
    return (estimated_bytes or 0) <= BROADCAST_BYTES


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in Spark's UnsafeRow format: one word plus any variable-length data."""
    word_bytes = F.lit(_WORD_BYTES).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return word_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return word_bytes + word_bytes * F.zeroifnull(F.array_size(value))
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            word_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, word_bytes)
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_bytes,
        )
    return word_bytes
