"""Approximate nearest neighbor search with an inverted file (IVF) index, far cheaper than exact search.

All n items are clustered by cosine similarity into about sqrt(n) *cells*. A search has two stages:
an exact search finds each query's top centroids, then the query is scored against only the items in
those cells. Like the items, the centroids are a DataFrame scored in tiles, so no task holds more
than one block of them. Large cells are also split into tiles, and queries whose cells contain too
few candidates fall back to exact search.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import mean_vector
from reelwise.operators import exact_search
from reelwise.operators.exact_search import (
    SearchSpec,
    find_exact_matches,
    match_in_tiles,
    merge_matches,
)
from reelwise.operators.joins import Lookup, semi_join
from reelwise.operators.ordering import with_running_total
from reelwise.operators.tiles import TileGrid, hash_to_block
from reelwise.scratch import materialize

K_MEANS_ITERATIONS = 4


@dataclass(frozen=True)
class CellIndex:
    """A reusable IVF index of materialized `items` (item_id, features, cell) and `centres` (cell, features)."""

    items: DataFrame
    centres: DataFrame

    @classmethod
    def build(
        cls, items: DataFrame, iterations: int = K_MEANS_ITERATIONS
    ) -> "CellIndex":
        """Run k-means on all items (item_id, features), initializing each centroid from an item selected by hash."""
        item_count, length = items.agg(F.count("*"), F.max(F.size("features"))).first()
        assigned_items = items.withColumn(
            "cell", hash_to_block("item_id", max(1, math.isqrt(item_count)))
        )
        index = cls._around(assigned_items, F.min_by("features", F.xxhash64("item_id")))
        for _ in range(iterations if item_count else 0):
            assignments = index._best_cells(
                items.withColumnRenamed("item_id", "query_id"), 1, cosine=True
            )
            assigned_items = materialize(
                items.join(
                    assignments.withColumnRenamed("query_id", "item_id"), "item_id"
                )
            )
            index = cls._around(assigned_items, mean_vector("features", length))
        return index

    @classmethod
    def _around(cls, assigned_items: DataFrame, centroid_expr: Column) -> "CellIndex":
        return cls(
            assigned_items,
            materialize(
                assigned_items.groupBy("cell").agg(centroid_expr.alias("features"))
            ),
        )

    def matches(self, search: SearchSpec, probe_count: int) -> DataFrame:
        """Search each query's top `probe_count` cells, with exact scores and full lists as in `find_exact_matches`."""
        query_cells = materialize(
            search.queries.join(
                self._best_cells(search.queries, probe_count, search.cosine), "query_id"
            )
        )
        approx_matches = materialize(self._match_in_cells(search, query_cells))

        complete_query_ids = approx_matches.filter(F.col("rank") == search.n).select(
            "query_id"
        )
        fallback_queries = materialize(
            search.queries.join(complete_query_ids, "query_id", "left_anti")
        )
        if fallback_queries.isEmpty():
            return approx_matches
        fallback_matches = find_exact_matches(
            replace(
                search,
                queries=fallback_queries,
                excluded=semi_join(search.excluded, fallback_queries, "query_id"),
            )
        )
        return approx_matches.join(
            complete_query_ids, "query_id", "left_semi"
        ).unionByName(fallback_matches)

    def _best_cells(
        self, queries: DataFrame, cell_count: int, cosine: bool
    ) -> DataFrame:
        no_exclusions = queries.select(
            "query_id", F.col("query_id").alias("item_id")
        ).limit(0)
        search = SearchSpec(
            queries,
            self.centres.withColumnRenamed("cell", "item_id"),
            no_exclusions,
            cell_count,
            cosine,
            tidy=True,
        )
        return find_exact_matches(search).select(
            "query_id", F.col("item_id").alias("cell")
        )

    def _match_in_cells(self, search: SearchSpec, query_cells: DataFrame) -> DataFrame:
        """Search each cell using a tile grid sized to its query and item counts."""
        query_blocks, item_blocks = (
            df.groupBy("cell").agg(
                F.ceil(F.count("*") / rows_per_tile).cast("int").alias(column_name)
            )
            for df, rows_per_tile, column_name in (
                (query_cells, exact_search.QUERIES_PER_TILE, "down"),
                (self.items, exact_search.ITEMS_PER_TILE, "across"),
            )
        )
        tiles_per_cell = F.col("down") * F.col("across")
        layout = Lookup(
            with_running_total(
                query_blocks.join(item_blocks, "cell"),
                ["cell"],
                tiles_per_cell,
                "tiles_so_far",
            )
        )
        tile_count = layout.rows.agg(F.max("tiles_so_far")).first()[0] or 1
        grid = TileGrid(
            F.col("down"), F.col("across"), F.col("tiles_so_far") - tiles_per_cell
        )

        items = layout.join(self.items, "cell")
        excluded = Lookup(items.drop("features")).join(search.excluded, "item_id")
        tile_matches = match_in_tiles(
            search, layout.join(query_cells, "cell"), items, excluded, grid, tile_count
        )
        return merge_matches(tile_matches, search.n)
