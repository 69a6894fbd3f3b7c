"""Near-duplicate detection using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

1. Documents with identical shingle sets are linked up front, and only one representative goes through LSH.
2. The smallest id in an LSH bucket is its *leader*. All documents that share any bucket with a leader
   form its *candidate group*, so two documents in the same bucket always share a candidate group.
3. Candidate groups are split into size-bounded tiles. A task intersects a tile's full shingle sets by
   matrix multiplication and emits a spanning forest instead of all pairs. Most groups fit in one tile.
4. In a multi-tile group, any missing edge involves a document outside the largest component. Those with
   too many unique shingles to reach the threshold are pruned; the rest are compared with every member.

The cost of a large near-duplicate cluster is therefore linear in its size, with no cap on bucket size.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.names import quoted_columns, unique_column_name
from reelwise.functions.vectors import to_list_array
from reelwise.llm import arrays, superminhash
from reelwise.llm.batches import sliced_udf
from reelwise.operators.components import connected_components, find_component_roots
from reelwise.operators.joins import Lookup, join_lookup, semi_join
from reelwise.operators.tiles import TILE_COLUMN, TileGrid
from reelwise.scratch import materialize_as_parquet

DOCUMENTS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 2**20
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose word shingles have a Jaccard similarity of at least `similarity`.

    Candidate pairs are verified exactly. `miss_rate` bounds the LSH false negative rate for pairs at
    the threshold; the rate drops sharply for more similar pairs.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    signature_size: int = 192
    miss_rate: float = 1e-6

    def is_enough(self, intersection_size, union_size):
        """Check whether Jaccard similarity meets the threshold, using integer arithmetic on columns or arrays."""
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept`
    (whether `doc_id` equals `component_id`).

    Text is not truncated. Null, empty and blank texts match nothing. Rows that share an id are treated
    as one document with the union of their edges. Rows with a null id are not compared: they are
    kept and have a null component. Other columns are ignored, and empty input returns no rows.
    """
    sketches = materialize_as_parquet(
        docs.select("doc_id", _minhash_sketch(config).alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    eligible = sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    eligible = join_lookup(
        eligible,
        _min_id_per_shared_key(eligible, "digest", "original"),
        "digest",
        "left",
    )
    is_duplicate = F.coalesce(F.col("original") < F.col("doc_id"), F.lit(False))
    duplicate_edges = eligible.filter(is_duplicate).select(
        F.col("doc_id").alias("node"), F.col("original").alias("neighbour")
    )

    buckets = eligible.filter(~is_duplicate).select(
        "doc_id", "n_shingles", F.explode("bands").alias("bucket")
    )
    candidates = join_lookup(
        buckets, _min_id_per_shared_key(buckets, "bucket", "leader"), "bucket"
    )
    candidates = materialize_as_parquet(
        candidates.select("leader", "doc_id", "n_shingles").distinct()
    )
    candidate_docs = semi_join(
        docs.select("doc_id", "text"), candidates, "doc_id"
    ).distinct()
    shingle_sets = materialize_as_parquet(
        candidate_docs.select("doc_id", _shingles(config).alias("shingles"))
    )

    labels = _label_groups(
        candidates, shingle_sets, duplicate_edges, config
    ).withColumnRenamed("node", "doc_id")
    components = join_lookup(
        labels, labels.groupBy("label").agg(F.min("doc_id").alias("smallest")), "label"
    )
    component_id = F.coalesce("smallest", "doc_id")
    return join_lookup(
        sketches.select("doc_id", "n_shingles"),
        components.drop("label"),
        "doc_id",
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by `find_near_duplicate_groups`, with all columns and one row per non-null id."""
    row_counts = (
        find_near_duplicate_groups(docs, config).groupBy("doc_id", "kept").count()
    )
    affected_ids = Lookup(
        row_counts.filter(~F.col("kept") | (F.col("count") > 1)).select(
            "doc_id", "kept"
        )
    )
    unaffected_docs = affected_ids.join(docs, "doc_id", "left_anti").select(
        quoted_columns(docs)
    )
    repeated_ids = affected_ids.rows.filter("kept")
    if repeated_ids.isEmpty():
        return unaffected_docs
    row_col = unique_column_name("row", docs)
    canonical_row = F.min_by(F.struct(quoted_columns(docs)), F.xxhash64("text")).alias(
        row_col
    )
    return unaffected_docs.union(
        semi_join(docs, repeated_ids, "doc_id")
        .groupBy("doc_id")
        .agg(canonical_row)
        .select(f"{row_col}.*")
    )


def _minhash_sketch(config: SimilarityConfig) -> Column:
    rows_per_band = superminhash.rows_per_band(
        config.signature_size, config.similarity, config.miss_rate
    )

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, offsets = superminhash.shingle_sets(texts, config.shingle_words)
        digests = [
            hashlib.sha256(shingles[start:stop]).digest()[:16]
            for start, stop in pairwise(offsets)
        ]
        keys = superminhash.band_keys(
            superminhash.compute_signatures(shingles, offsets, config.signature_size),
            rows_per_band,
        )
        return arrays.build_struct_array(
            n_shingles=np.diff(offsets),
            digest=digests,
            bands=to_list_array(keys.view(np.int64)),
        )

    return sliced_udf(
        compute_sketches, "n_shingles bigint, digest binary, bands array<bigint>"
    )("text")


def _shingles(config: SimilarityConfig) -> Column:
    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = superminhash.shingle_sets(texts, config.shingle_words)
        return arrays.build_list_array(shingles.view(np.int64), offsets)

    return sliced_udf(compute_shingles, "array<bigint>")("text")


def _min_id_per_shared_key(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return the minimum `doc_id` for each key shared by multiple documents."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias(output_col), F.max("doc_id").alias("largest")
    )
    return id_ranges.filter(F.col(output_col) < F.col("largest")).drop("largest")


def _label_groups(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    duplicate_edges: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the connected component `label` of each linked document (`node`)."""
    group_stats = candidates.groupBy("leader").agg(
        _block_count().alias("blocks"), F.min("n_shingles").alias("fewest")
    )
    large_groups = Lookup(group_stats.filter(F.col("blocks") > 1))
    # Hash each member of a large group to two tiles, so the overlap connects components across tiles.
    tile_ids = [
        F.pmod(F.xxhash64("leader", "doc_id", F.lit(salt)), 2 * F.col("blocks"))
        for salt in range(2)
    ]
    tiled_docs = large_groups.join(candidates, "leader", "left").withColumn(
        TILE_COLUMN, F.explode(F.array_distinct(F.array(tile_ids)))
    )
    labels = connected_components(
        _build_spanning_forests(
            tiled_docs.join(shingle_sets, "doc_id"), "doc_id", config
        ).union(duplicate_edges)
    )
    if large_groups.rows.isEmpty():
        return labels
    cross_edges = materialize_as_parquet(
        _find_cross_group_edges(
            large_groups.join(candidates, "leader"), labels, shingle_sets, config
        )
    )
    return (
        labels
        if cross_edges.isEmpty()
        else connected_components(cross_edges.union(labels))
    )


def _find_cross_group_edges(
    members: DataFrame,
    labels: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Find missing cross-component edges for documents outside the largest component of a multi-tile group."""
    shingle_sets = _with_unique_shingle_count(
        semi_join(shingle_sets, members, "doc_id")
    )
    members = Lookup(labels.withColumnRenamed("node", "doc_id"), stored=True).join(
        members, "doc_id", "left"
    )
    members = members.withColumn("label", F.coalesce("label", "doc_id")).join(
        shingle_sets, "doc_id"
    )
    # Prune by a Jaccard upper bound: any union holds this set's unique shingles plus at least `fewest` others.
    shared_count = F.size("shingles") - F.col("own")
    members = materialize_as_parquet(
        members.filter(
            config.is_enough(
                shared_count, F.greatest("fewest", shared_count) + F.col("own")
            )
        )
    )

    component_sizes = members.groupBy("leader", "label").count()
    largest_components = component_sizes.groupBy("leader").agg(
        F.max(F.struct("count", "label"))["label"].alias("core")
    )
    members = join_lookup(members, largest_components, "leader")
    is_outside_largest = F.col("label") != F.col("core")
    grid_sizes = members.groupBy("leader").agg(
        _block_count(is_outside_largest).alias("down"), _block_count().alias("across")
    )
    members = join_lookup(members, grid_sizes.filter(F.col("down") > 0), "leader")
    grid = TileGrid(F.col("down"), F.col("across"))
    tiled_docs = grid.place_rows(
        members.filter(is_outside_largest), "doc_id"
    ).unionByName(grid.place_columns(members, "doc_id"))
    return _build_spanning_forests(tiled_docs, "label", config)


def _with_unique_shingle_count(shingle_sets: DataFrame) -> DataFrame:
    """Add an `own` column counting the shingles that appear in no other set."""
    shingle_sets = shingle_sets.withColumn("set", F.xxhash64("doc_id", "shingles"))
    frequencies = shingle_sets.select(
        "set", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    frequencies = frequencies.agg(
        F.count("*").alias("holders"), F.min("set").alias("set")
    )
    unique_counts = (
        frequencies.filter(F.col("holders") == 1)
        .groupBy("set")
        .agg(F.count("*").alias("own"))
    )
    return join_lookup(shingle_sets, unique_counts, "set", "left").select(
        "doc_id", "shingles", F.zeroifnull("own").alias("own")
    )


def _block_count(condition: Column | None = None) -> Column:
    """Return an aggregate for the number of blocks needed to meet the per-block document and shingle limits."""
    weight = F.greatest("n_shingles", F.lit(SHINGLES_PER_BLOCK // DOCUMENTS_PER_BLOCK))
    return F.ceil(
        F.sum(weight if condition is None else F.when(condition, weight))
        / SHINGLES_PER_BLOCK
    )


def _build_spanning_forests(
    tiled_docs: DataFrame, node_col: str, config: SimilarityConfig
) -> DataFrame:
    """Return a spanning forest of each tile's similarity graph, using `node_col` as the node id."""

    def build_forest(tile: pa.Table) -> pa.Table:
        ids = tile[node_col].to_numpy().astype(np.int64)
        shingles, offsets = arrays.flatten_lists(tile["shingles"].combine_chunks())
        intersections = _intersection_sizes(shingles, offsets)
        sizes = np.diff(offsets)
        left, right = np.nonzero(
            np.triu(
                config.is_enough(intersections, sizes[:, None] + sizes - intersections),
                1,
            )
        )
        roots = ids[find_component_roots(left, right, len(ids))]
        return pa.table({"node": ids[ids != roots], "neighbour": roots[ids != roots]})

    tiles = tiled_docs.select("leader", TILE_COLUMN, node_col, "shingles").groupBy(
        "leader", TILE_COLUMN
    )
    return tiles.applyInArrow(build_forest, "node bigint, neighbour bigint")


def _intersection_sizes(elements: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes. Only off-diagonal entries are valid."""
    codes = elements.dictionary_encode().indices.to_numpy()
    n_sets = len(offsets) - 1
    is_shared = np.bincount(codes) > 1
    rows = arrays.parent_indices(offsets)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    n_columns = int(is_shared.sum())
    chunk_size = max(1, _MATRIX_CELLS // n_sets)
    intersections = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, n_columns, chunk_size):
        incidence = np.zeros((n_sets, min(chunk_size, n_columns - start)), np.float32)
        in_chunk = columns // chunk_size == start // chunk_size
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
