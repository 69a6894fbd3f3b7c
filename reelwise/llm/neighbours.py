"""Nearest-neighbour search by cosine similarity, using a vantage-point tree per shard.

Vectors are hash-partitioned by id into size-bounded shards, so duplicate vectors do not cause skew. Each tree
is built once and materialized. Every query block is then searched against every shard, emitting up to `k` rows
per query and shard. Cost scales with queries times shards; the benefit of pruning depends on the data.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numbers import is_finite
from reelwise.functions.vectors import is_nonzero_vector, to_list_array, to_matrix
from reelwise.llm.vantage_tree import TreeSearch, VantageTree
from reelwise.operators.ordering import top_per_group
from reelwise.operators.tiles import (
    TileGrid,
    block_count,
    hash_to_block,
    repartition_by_tile,
    map_tiles,
)
from reelwise.scratch import materialize_as_parquet
from reelwise.session import core_count

SHARD_ROWS = 16_384
LEAF_ROWS = 32
QUERIES_PER_BLOCK = 8_192
PRUNING_FACTOR = 2.0


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index. `rows` holds the materialized trees, one per shard and vector dimension."""

    rows: DataFrame
    shards: int
    leaf_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_rows: int = SHARD_ROWS,
        leaf_rows: int = LEAF_ROWS,
    ) -> "VectorIndex":
        """Index every row (`vec_id`, `embedding`), including duplicates. Other columns are ignored.

        Rows are excluded from both the index and queries if their id is null, or their vector is null,
        empty, all zeros, or contains a null or non-finite value.
        """

        def build_trees(shard: pa.Table) -> pa.Table:
            tables = []
            for _, rows in _group_by_dimension(shard):
                tree = VantageTree.build(
                    rows["vec_id"].to_numpy(), to_matrix(rows["embedding"]), leaf_rows
                )
                embedding = to_list_array(tree.vectors).cast(rows["embedding"].type)
                nodes = {
                    "position": np.arange(len(rows)),
                    "vantage": tree.vantage,
                    "radius": tree.radius,
                }
                tables.append(
                    pa.table({"vec_id": tree.ids, "embedding": embedding} | nodes)
                )
            return pa.concat_tables(tables)

        valid_vectors = _filter_valid_vectors(vectors)
        n_shards = block_count(vectors.count(), shard_rows)
        vector_type = valid_vectors.schema["embedding"].dataType.simpleString()
        schema = f"vec_id bigint, embedding {vector_type}, position bigint, vantage bigint, radius double"
        trees = valid_vectors.groupBy(hash_to_block("vec_id", n_shards)).applyInArrow(
            build_trees, schema
        )
        return cls(materialize_as_parquet(trees), n_shards, leaf_rows)

    def search(
        self, queries: DataFrame, k: int, factor: float = PRUNING_FACTOR
    ) -> DataFrame:
        """Return up to `k` nearest neighbours per query as `query_id`, `rank`, `vec_id` and `score`.

        A `factor` of 1 gives exact results; larger values prune more and return neighbours at most `factor`
        times as far as the true ones. The score is the double-precision cosine similarity of the original
        vectors, with ties broken by smallest id. Queries only match vectors with the same dimension and a
        different id. Queries are deduplicated, and an empty index or query set returns no rows.
        """
        leaf_rows = self.leaf_rows

        def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
            trees = dict(_group_by_dimension(shard.sort_by("position")))
            results = []
            for dimension, query_rows in _group_by_dimension(query_block):
                if dimension in trees:
                    results.append(
                        _search_tree(trees[dimension], leaf_rows, query_rows, k, factor)
                    )
            return pa.concat_tables(results) if results else pa.table({})

        queries = materialize_as_parquet(_filter_valid_vectors(queries).distinct())
        cores_per_shard = math.ceil(core_count(queries.sparkSession) / self.shards)
        grid = TileGrid(
            block_count(queries.count(), QUERIES_PER_BLOCK, cores_per_shard),
            self.shards,
        )
        tiled_inputs = grid.place_rows(queries, "vec_id"), grid.place_columns(
            self.rows, "vec_id"
        )
        query_blocks, shards = (
            repartition_by_tile(df, grid.tile_count) for df in tiled_inputs
        )
        candidates = map_tiles(
            query_blocks,
            shards,
            search_shard,
            "query_id bigint, vec_id bigint, score double",
        )
        return top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)

    def recall(
        self, queries: DataFrame, k: int, factor: float = PRUNING_FACTOR
    ) -> float:
        """Compute recall@k of `search` against a brute-force baseline (a factor of 0 disables pruning)."""
        exact, approximate = (
            self.search(queries, k, pruning_factor).select("query_id", "vec_id")
            for pruning_factor in (0, factor)
        )
        joined = exact.join(
            approximate.distinct().withColumn("found", F.lit(1)),
            ["query_id", "vec_id"],
            "left",
        )
        return joined.agg(F.coalesce(F.avg(F.zeroifnull("found")), F.lit(1.0))).first()[
            0
        ]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    df = vectors.select(F.col("vec_id").cast("bigint"), vector)
    return df.filter(
        F.col("vec_id").isNotNull()
        & F.forall(vector, is_finite)
        & is_nonzero_vector(vector)
    )


def _group_by_dimension(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    dimensions = pc.list_value_length(table["embedding"])
    return (
        (dimension, table.filter(pc.equal(dimensions, dimension)))
        for dimension in dimensions.unique().to_pylist()
    )


def _search_tree(
    tree_rows: pa.Table, leaf_rows: int, queries: pa.Table, k: int, factor: float
) -> pa.Table:
    ids, vantage, radius = (
        tree_rows[name].to_numpy() for name in ("vec_id", "vantage", "radius")
    )
    tree = VantageTree(
        ids, to_matrix(tree_rows["embedding"]), vantage, radius, leaf_rows
    )
    query_ids = queries["vec_id"].to_numpy()
    search = TreeSearch(tree, query_ids, to_matrix(queries["embedding"]), k, factor)
    hits = np.nonzero(np.isfinite(search.scores))
    return pa.table(
        {
            "query_id": query_ids[hits[0]],
            "vec_id": search.ids[hits],
            "score": search.scores[hits],
        }
    )
