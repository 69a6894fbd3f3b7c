"""Deterministically shuffle a table into shards using a Feistel permutation of its row numbers.

Rows are numbered in key order. A seeded permutation maps each row number to a position, which
determines the shard and the slot within it. Given only the row count and the seed, a data loader
can therefore map any row number to its position and back.

Only built-in functions are used; no Python runs on the executors.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from reelwise.functions.names import quoted_columns, quoted, unique_column_name
from reelwise.functions.numbers import floor_div
from reelwise.scratch import materialize_as_parquet

FEISTEL_STEPS = 6

# Number of low bits in which `monotonically_increasing_id` stores the row number within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of `range(size)` (Black and Rogaway, CT-RSA 2002).

    The Feistel network permutes a near-square grid with slightly more than `size` cells. Results
    that are out of range are permuted again until they are in range (cycle walking). No cell is
    visited twice, so the number of out-of-range cells is an exact bound on the iterations.
    """

    size: int
    seed: int = 0

    def position_of(self, index: Column) -> Column:
        """Return the permuted position of `index`."""
        return self._walk(index, self._forward, range(FEISTEL_STEPS))

    def number_at(self, position: Column) -> Column:
        """Return the original index at `position`, inverting `position_of`."""
        return self._walk(position, self._backward, range(FEISTEL_STEPS)[::-1])

    @property
    def _height(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    @property
    def _width(self) -> int:
        return max(1, -(-self.size // self._height))

    def _forward(self, cell: Column, step: Column) -> Column:
        left = floor_div(cell, self._width)
        right = cell % self._width
        return right * self._height + (left + self._shift(right, step)) % self._height

    def _backward(self, cell: Column, step: Column) -> Column:
        right = floor_div(cell, self._height)
        shifted = cell % self._height
        return (
            F.pmod(shifted - self._shift(right, step), self._height) * self._width
            + right
        )

    def _shift(self, half: Column, step: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("bigint"), step, half), self._height
        )

    def _walk(
        self,
        start: Column,
        apply_step: Callable[[Column, Column], Column],
        steps: range,
    ) -> Column:
        def apply_feistel(
            cell: Column, finish: Callable[[Column], Column] | None = None
        ) -> Column:
            return F.aggregate(
                F.lit(list(steps)),
                cell,
                lambda acc, step: apply_step(acc, step),
                finish,
            )

        def apply_if_out_of_range(
            cell: Column, func: Callable[[Column], Column]
        ) -> Column:
            return F.when(cell < self.size, cell).otherwise(func(cell))

        def cycle_walk(cell: Column) -> Column:
            attempts = F.sequence(
                F.lit(0), F.lit(self._height * self._width - self.size)
            )
            return F.aggregate(
                attempts, cell, lambda acc, _: apply_if_out_of_range(acc, apply_feistel)
            )

        return apply_feistel(
            start.cast("bigint"), lambda cell: apply_if_out_of_range(cell, cycle_walk)
        )


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add zero-based `shard` and `slot` columns. Slots are contiguous, and shard sizes differ by at most one row.

    The result depends on the rows and the seed, not on partitioning. Null keys are numbered first,
    and ties are broken by a hash of the atomic columns. Duplicate rows each get their own slot, texts
    may be null or of any length, and empty input gives empty output. Existing `shard` and `slot`
    columns are replaced. All columns go through the sort, so select only the ones you need.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    position_col = unique_column_name("position", df)
    numbered, row_count = _with_row_numbers(df, key, position_col)
    permuted = numbered.withColumn(
        position_col, Permutation(row_count, seed).position_of(F.col(position_col))
    )
    shard_cols = {
        "shard": (F.col(position_col) % num_shards).cast("int"),
        "slot": floor_div(F.col(position_col), num_shards),
    }
    return permuted.withColumns(shard_cols).drop(position_col)


def write_shards(
    df: DataFrame, path: str, num_shards: int, seed: int = 0, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by shard, with file name order matching slot order.

    Each shard is split into slot ranges, so no task has to write an entire shard.
    """
    assign_shards(df, num_shards, seed, key).orderBy("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _with_row_numbers(
    df: DataFrame, key: str, output_col: str
) -> tuple[DataFrame, int]:
    """Return `df` with zero-based row numbers, and its row count. Only one count per partition is collected."""
    atomic_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    # Use the input partition id as the final tiebreaker so even duplicate rows spread across range partitions.
    sorted_df = df.withColumn(output_col, F.spark_partition_id()).orderBy(
        quoted(key), F.xxhash64(*atomic_cols), output_col
    )
    with_ids = materialize_as_parquet(
        sorted_df.select(
            *quoted_columns(df), F.monotonically_increasing_id().alias(output_col)
        )
    )

    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    counts = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (counts.get(index, 0) for index in range(max(counts, default=0))), initial=0
        )
    )
    row_number = F.get(F.lit(offsets), partition_id) + F.col(output_col) % 2**_ROW_BITS
    return with_ids.withColumn(output_col, row_number), sum(counts.values())
