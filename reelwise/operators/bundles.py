"""Pack matrix cells into compressed per-tile bundles to reduce shuffle overhead.

A cell is only a few small numbers, so one row per cell is mostly overhead, both in the shuffle and
in the subsequent sort. Instead, each task buffers a bounded number of cells and emits one row per tile.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelwise.operators.tiles import TILE_COLUMN

BUNDLE = "bundle"
CELLS_PER_BATCH = 2**18


def bundle_cells(tiled_cells: DataFrame, cell_type: np.dtype) -> DataFrame:
    """Pack tiled cells into (tile, bundle) rows. The columns named by `cell_type` must be numeric and non-null."""
    cells = tiled_cells.select(TILE_COLUMN, *cell_type.names)
    return cells.mapInArrow(
        partial(_bundle_batches, cell_type=cell_type),
        f"{TILE_COLUMN} int, {BUNDLE} binary",
    )


def unbundle_cells(bundles: pa.ChunkedArray, cell_type: np.dtype) -> np.ndarray:
    """Decompress any number of bundles into a single record array of cells."""
    byte_planes = [
        np.frombuffer(zlib.decompress(bundle.as_py()), np.uint8) for bundle in bundles
    ]
    width = cell_type.itemsize
    cells = np.concatenate(
        [
            np.empty((0, width), np.uint8),
            *[plane.reshape(width, -1).T for plane in byte_planes],
        ]
    )
    return cells.ravel().view(cell_type)


def _bundle_batches(
    batches: Iterator[pa.RecordBatch], cell_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    buffer, num_cells = [], 0
    for batch in batches:
        buffer.append(batch)
        num_cells += len(batch)
        if num_cells >= CELLS_PER_BATCH:
            yield _bundle(pa.Table.from_batches(buffer), cell_type)
            buffer, num_cells = [], 0
    if num_cells:
        yield _bundle(pa.Table.from_batches(buffer), cell_type)


def _bundle(tiled_cells: pa.Table, cell_type: np.dtype) -> pa.RecordBatch:
    """Compress cells into one bundle per tile, sorting and byte-transposing them for a better compression ratio."""
    tile_ids, *columns = (
        column.combine_chunks().to_numpy() for column in tiled_cells.columns
    )
    order = np.lexsort((columns[0], tile_ids))
    cells = np.rec.fromarrays([column[order] for column in columns], cell_type)
    unique_tiles, starts = np.unique(tile_ids[order], return_index=True)
    tile_chunks = np.split(
        np.frombuffer(cells, np.uint8).reshape(len(cells), -1), starts[1:]
    )
    return pa.record_batch(
        {
            TILE_COLUMN: unique_tiles,
            BUNDLE: [
                zlib.compress(chunk.T.tobytes(), level=1) for chunk in tile_chunks
            ],
        }
    )
