"""Block partitioning of matrices into tiles, each small enough for one NumPy call in one task.

Row ids and column ids are hashed into blocks, and a tile is one row block by one column block.
Row vectors are replicated to every tile in their row block, and column vectors to every tile in
their column block. Each matrix cell belongs to exactly one tile. This limits each call to one block
per side and mitigates skew by spreading the cells of a hot row or column across all of its tiles.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.session import max_shuffle_partitions

TILE_COLUMN = "tile"

# Below this many rows, task overhead outweighs the gain in parallelism.
_MIN_ROWS_PER_BLOCK = 128


@dataclass(frozen=True)
class TileGrid:
    """A grid of tiles in row-major order from `first_tile`. Fields are Columns when a table holds several grids."""

    row_blocks: int | Column
    column_blocks: int | Column
    first_tile: int | Column = 0

    @property
    def tile_count(self) -> int | Column:
        """The number of tiles."""
        return self.row_blocks * self.column_blocks

    def place_cells(self, cells: DataFrame, row_id: str, column_id: str) -> DataFrame:
        """Assign each matrix cell to its tile."""
        return self._place(
            cells,
            hash_to_block(row_id, self.row_blocks),
            hash_to_block(column_id, self.column_blocks),
        )

    def place_rows(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Replicate each matrix row to every tile in its row block."""
        replicated = rows.withColumn("block", _explode_block_ids(self.column_blocks))
        return self._place(
            replicated, hash_to_block(row_id, self.row_blocks), F.col("block")
        ).drop("block")

    def place_columns(self, columns: DataFrame, column_id: str) -> DataFrame:
        """Replicate each matrix column to every tile in its column block."""
        replicated = columns.withColumn("block", _explode_block_ids(self.row_blocks))
        return self._place(
            replicated, F.col("block"), hash_to_block(column_id, self.column_blocks)
        ).drop("block")

    def _place(
        self, df: DataFrame, row_block: Column, column_block: Column
    ) -> DataFrame:
        return df.withColumn(
            TILE_COLUMN,
            (row_block * self.column_blocks + column_block + self.first_tile).cast(
                "int"
            ),
        )


def block_count(
    num_rows: int, max_rows_per_block: int, target_blocks: float = 1
) -> int:
    """Return a block count that respects `max_rows_per_block`, raised toward `target_blocks` given enough rows."""
    capped_target = min(
        math.ceil(target_blocks), math.ceil(num_rows / _MIN_ROWS_PER_BLOCK)
    )
    return max(1, capped_target, math.ceil(num_rows / max_rows_per_block))


def hash_to_block(id_column: str, num_blocks: int | Column) -> Column:
    """Hash an id column to a block index."""
    return F.pmod(F.xxhash64(id_column), F.lit(num_blocks))


def repartition_by_tile(df: DataFrame, tile_count: int) -> DataFrame:
    """Assign tiles to partitions round-robin, which balances them better than hash partitioning."""
    # Re-alias the columns to avoid an ambiguous self-join error when both sides derive from the same table.
    aliased = df.select([F.col(name).alias(name) for name in df.columns])
    return aliased.repartitionById(
        min(tile_count, max_shuffle_partitions(df.sparkSession)), TILE_COLUMN
    )


def map_tiles(
    left: DataFrame,
    right: DataFrame,
    compute: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compute` to each tile with rows on both sides. Expects inputs from `repartition_by_tile`."""

    def compute_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return (
            compute(left_rows, right_rows)
            if len(left_rows) and len(right_rows)
            else pa.table({})
        )

    return (
        left.groupBy(TILE_COLUMN)
        .cogroup(right.groupBy(TILE_COLUMN))
        .applyInArrow(compute_tile, schema)
    )


def _explode_block_ids(num_blocks: int | Column) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks) - 1))
