"""Exact top-N search over item vectors for each query vector.

Queries and items are co-partitioned into tiles. Each tile multiplies its two blocks of vectors, masks the
excluded pairs and emits only its top N per query, so the full score matrix never becomes rows. Exclusions
are cells in the same grid, so a query that excludes nearly everything costs no more than any other.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import find_indices, to_matrix, normalize_rows
from reelwise.operators.bundles import BUNDLE, bundle_cells, unbundle_cells
from reelwise.operators.joins import semi_join
from reelwise.operators.ordering import top_per_group
from reelwise.operators.tiles import (
    TILE_COLUMN,
    TileGrid,
    block_count,
    repartition_by_tile,
    map_tiles,
)
from reelwise.session import core_count

QUERIES_PER_TILE = 8_192
ITEMS_PER_TILE = 16_384

_MAX_SCORES_PER_BATCH = 2**19
_MATCH_COLUMNS = ["query_id", "rank", "item_id", "score"]
_EXCLUDED_PAIR_DTYPE = np.dtype([("query_id", "<i8"), ("item_id", "<i8")])


@dataclass(frozen=True)
class SearchSpec:
    """Parameters for finding the top `n` `items` (item_id, features) for each of `queries` (query_id, features).

    Pairs in `excluded` (query_id, item_id) never match. The score is the dot product, or cosine similarity
    if `cosine` is set. If `places` is set, scores are compared at that many decimal places. Ties go to the
    smaller item id. The vectors must be finite and cheap to read more than once. Set `tidy` if the excluded
    pairs are already distinct and mostly refer to these items, to skip filtering and deduplicating them.
    """

    queries: DataFrame
    items: DataFrame
    excluded: DataFrame
    n: int
    cosine: bool = False
    places: int | None = None
    tidy: bool = False

    def __post_init__(self):
        if self.n < 1:
            raise ValueError(
                f"A search needs at least one result per query, not {self.n}."
            )


def find_exact_matches(spec: SearchSpec) -> DataFrame:
    """Return the matches as (query_id, rank, item_id, score). A query with too few candidates gets fewer rows."""
    column_blocks = block_count(spec.items.count(), ITEMS_PER_TILE)
    min_row_blocks = core_count(spec.queries.sparkSession) / column_blocks
    grid = TileGrid(
        block_count(spec.queries.count(), QUERIES_PER_TILE, min_row_blocks),
        column_blocks,
    )

    excluded = (
        spec.excluded if spec.tidy else semi_join(spec.excluded, spec.items, "item_id")
    )
    matches = match_in_tiles(
        spec, spec.queries, spec.items, excluded, grid, grid.tile_count
    )
    return (
        matches.select(_MATCH_COLUMNS)
        if column_blocks == 1
        else merge_matches(matches, spec.n)
    )


def match_in_tiles(
    spec: SearchSpec,
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    grid: TileGrid,
    tile_count: int,
) -> DataFrame:
    """Return each query's top matches within each of its tiles."""
    vectors = grid.place_rows(queries, "query_id").select(
        TILE_COLUMN, "query_id", "features"
    )
    exclusions = (
        grid.place_cells(excluded, "query_id", "item_id")
        .select(TILE_COLUMN, "query_id", "item_id")
        .dropna()
    )
    # Use empty arrays because Spark takes quadratic time to convert a long run of null arrays to Arrow.
    exclusions = bundle_cells(
        exclusions if spec.tidy else exclusions.distinct(), _EXCLUDED_PAIR_DTYPE
    ).withColumn("features", F.array())
    return map_tiles(
        repartition_by_tile(
            vectors.unionByName(exclusions, allowMissingColumns=True), tile_count
        ),
        repartition_by_tile(
            grid.place_columns(items, "item_id").select(
                TILE_COLUMN, "item_id", "features"
            ),
            tile_count,
        ),
        partial(_match_tile, n=spec.n, cosine=spec.cosine, places=spec.places),
        "query_id bigint, rank int, item_id bigint, score double, compared double",
    )


def merge_matches(matches: DataFrame, n: int) -> DataFrame:
    """Merge the per-tile matches into the overall top `n` for each query."""
    top_matches = top_per_group(
        matches.drop("rank"), ["query_id"], [F.desc("compared"), "item_id"], n
    )
    return top_matches.select(_MATCH_COLUMNS)


def _match_tile(
    left: pa.Table, items: pa.Table, *, n: int, cosine: bool, places: int | None
) -> pa.Table:
    queries = left.filter(pc.is_null(left[BUNDLE])).sort_by("query_id")
    if not len(queries):
        return pa.table({})
    items = items.sort_by("item_id")
    query_ids = queries["query_id"].to_numpy()
    item_ids = items["item_id"].to_numpy()
    query_matrix = to_matrix(queries["features"])
    item_matrix = to_matrix(items["features"])
    if cosine:
        query_matrix = normalize_rows(query_matrix)
        item_matrix = normalize_rows(item_matrix)

    exclusions = unbundle_cells(left[BUNDLE].drop_null(), _EXCLUDED_PAIR_DTYPE)
    rows = find_indices(query_ids, exclusions["query_id"])
    columns = find_indices(item_ids, exclusions["item_id"])
    masked_indices = np.sort(
        (rows * len(items) + columns)[(rows >= 0) & (columns >= 0)]
    )
    top_indices, ranking_scores = _top_n_items(
        query_matrix, item_matrix, masked_indices, min(n, len(items)), places
    )

    rows, ranks = np.nonzero(ranking_scores > -np.inf)
    columns = top_indices[rows, ranks]
    ranking_scores = ranking_scores[rows, ranks]
    scores = (
        ranking_scores
        if places is None
        else (query_matrix[rows] * item_matrix[columns]).sum(axis=1)
    )
    return pa.table(
        {
            "query_id": query_ids[rows],
            "rank": (ranks + 1).astype(np.int32),
            "item_id": item_ids[columns],
            "score": scores,
            "compared": ranking_scores,
        }
    )


def _top_n_items(
    queries: np.ndarray,
    items: np.ndarray,
    masked_indices: np.ndarray,
    n: int,
    places: int | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each query's top `n` items. Scores are -inf once candidates are exhausted.

    `masked_indices` holds sorted indices into the flattened score matrix.
    """
    top_indices = np.empty((len(queries), n), dtype=np.int64)
    ranking_scores = np.empty((len(queries), n))
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(items))
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size] @ items.T
        if places is not None:
            scores = scores.round(places)
        lo, hi = np.searchsorted(
            masked_indices, [start * len(items), (start + batch_size) * len(items)]
        )
        np.put(scores, masked_indices[lo:hi] - start * len(items), -np.inf)
        rows = np.arange(len(scores))
        for rank in range(n):
            # argmax returns the first maximum, so ties go to the smallest item id.
            max_indices = scores.argmax(axis=1)
            top_indices[start + rows, rank], ranking_scores[start + rows, rank] = (
                max_indices,
                scores[rows, max_indices],
            )
            scores[rows, max_indices] = -np.inf
    return top_indices, ranking_scores
