"""Item-based and popularity recommendations computed directly from ratings, without a trained model.

A self-join on the ratings would emit every pair of each user's movies, so a single heavy user
could produce billions of rows. Co-occurrence counts are computed as a sparse matrix product instead.
Users are hashed into *shards* of bounded size, each shard's movies are split into a grid of tiles,
and each tile counts the overlaps between its two movie blocks in NumPy. It emits one packed array of
counts per movie. These are summed across shards and reduced to the top N before any pair becomes a row.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.vectors import find_indices
from reelwise.operators.joins import Lookup, join_lookup
from reelwise.operators.ordering import top_per_group, with_global_row_number
from reelwise.operators.scoring import SCORE_DECIMAL_PLACES
from reelwise.operators.spreading import repartition_by_size
from reelwise.operators.tiles import (
    TILE_COLUMN,
    TileGrid,
    block_count,
    hash_to_block,
    repartition_by_tile,
    map_tiles,
)
from reelwise.schemas import LIKE_THRESHOLD, LIST_LENGTH, USER_MOVIE_KEY
from reelwise.scratch import materialize
from reelwise.session import core_count

RATINGS_PER_SHARD = 2**22
USERS_PER_SHARD = 2**19

# A tile holds at most MOVIES_PER_BLOCK**2 counts.
MOVIES_PER_BLOCK = 4_096

# The raters of a popular movie account for nearly all of a shard's ratings, so these are counted in batches.
RATINGS_AT_ONCE = 2**17

# A movie is identified by its slot, i.e. its index within its block.
_OVERLAP = np.dtype([("slot", "<u2"), ("shared_users", "<u4")])

# Estimated join fan-out: about half of the pairs are liked and match a few neighbours. Only used to size tasks.
_VOTES_PER_PAIR = 3


def find_similar_movies(pairs: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Return the `n` most similar movies for each movie, by cosine similarity of their sets of raters.

    All users are included, even heavy ones. `pairs` holds (user_id, movie_id) and may contain duplicates.
    """
    stats = pairs.agg(
        F.count("*"),
        F.approx_count_distinct("user_id"),
        F.approx_count_distinct("movie_id"),
    )
    num_ratings, num_users, num_movies = stats.first()
    num_shards = max(
        block_count(num_ratings, RATINGS_PER_SHARD),
        block_count(num_users, USERS_PER_SHARD),
    )
    num_blocks = block_count(
        num_movies,
        MOVIES_PER_BLOCK,
        math.sqrt(2 * core_count(pairs.sparkSession) / num_shards),
    )

    sharded = pairs.select(
        *USER_MOVIE_KEY, hash_to_block("user_id", num_shards).alias("shard")
    )
    by_shard = repartition_by_size(
        sharded, "movie_id", "shard", size=num_ratings
    ).groupBy("movie_id", "shard")
    audiences = materialize(by_shard.agg(F.collect_set("user_id").alias("audience")))
    rater_counts = audiences.groupBy("movie_id").agg(
        F.sum(F.size("audience")).cast("double").alias("raters")
    )
    slot = (
        F.row_number().over(
            Window.partitionBy(hash_to_block("movie_id", num_blocks)).orderBy(
                "movie_id"
            )
        )
        - 1
    )
    catalog = Lookup(rater_counts.withColumn("slot", slot))
    overlaps = find_top_overlaps(
        catalog.join(audiences, "movie_id"), catalog.rows, num_shards, num_blocks, n
    )
    overlaps = catalog.join(overlaps, "movie_id")

    # A single division of whole numbers ensures that mathematically equal similarities yield identical doubles.
    similarity = F.sqrt(
        F.pow("shared_users", 2) / (F.col("raters") * F.col("other_raters"))
    )
    scored = overlaps.select(
        "movie_id", "similar_movie_id", "shared_users", similarity.alias("similarity")
    )
    return top_per_group(
        scored, ["movie_id"], [F.desc("similarity"), "similar_movie_id"], n
    )


def recommend_from_neighbours(
    ratings: DataFrame, neighbours: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top `n` unseen movies among the `find_similar_movies` neighbours of those they liked.

    A candidate's score is the sum of its similarities to the user's liked movies. The most similar is given as the reason.
    """
    # Ranking each candidate's possible reasons keeps the large aggregation purely numeric, which avoids a sort.
    similarity_window = Window.partitionBy("candidate").orderBy(
        F.desc("similarity"), "movie_id"
    )
    edges = neighbours.select(
        "movie_id", F.col("similar_movie_id").alias("candidate"), "similarity"
    )
    edges = Lookup(edges.withColumn("reason", F.row_number().over(similarity_window)))

    # A self-edge has reason 0, which is always the minimum and so flags a rated movie as seen.
    self_edges = edges.rows.select(
        F.col("candidate").alias("movie_id"), "candidate", F.lit(0).alias("reason")
    ).distinct()
    candidate_lookup = Lookup(
        edges.rows.unionByName(self_edges, allowMissingColumns=True)
    )

    # Deduplicate to one row per user and movie, then partition by user to join, sum and rank without another shuffle.
    num_ratings = ratings.count()
    is_liked = F.col("rating") >= LIKE_THRESHOLD
    pairs = repartition_by_size(
        ratings.select(*USER_MOVIE_KEY, is_liked.alias("liked")),
        *USER_MOVIE_KEY,
        size=num_ratings,
    )
    pairs = repartition_by_size(
        pairs.groupBy(USER_MOVIE_KEY).agg(F.max("liked").alias("liked")),
        "user_id",
        size=num_ratings * _VOTES_PER_PAIR,
    )
    candidates = (
        candidate_lookup.join(pairs, "movie_id", skewed_like=ratings)
        .filter(F.col("liked") | (F.col("reason") == 0))
        .groupBy("user_id", "candidate")
        .agg(F.sum("similarity").alias("score"), F.min("reason").alias("reason"))
        .filter(F.col("reason") > 0)
    )
    top_candidates = top_per_group(
        candidates,
        ["user_id"],
        [F.round("score", SCORE_DECIMAL_PLACES).desc(), "candidate"],
        n,
    )
    return edges.join(top_candidates, ["candidate", "reason"]).select(
        "user_id",
        "rank",
        F.col("candidate").alias("movie_id"),
        "score",
        F.col("movie_id").alias("because_movie_id"),
    )


def recommend_popular_unseen(
    users: DataFrame, pairs: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the top `n` movies by rater count that each user has not rated. `users` must be distinct.

    For a user who rated k movies, these are within the top k + n of the popularity ranking. The cost
    is therefore proportional to these users' ratings, not to users times movies.
    """
    rater_counts = materialize(
        pairs.groupBy("movie_id").agg(F.count_distinct("user_id").alias("raters"))
    )
    ranked_movies = with_global_row_number(
        rater_counts, [F.desc("raters"), "movie_id"], "place"
    )

    target_users = Lookup(users.select("user_id"))
    seen = materialize(target_users.join(pairs, "user_id", "left_semi").distinct())
    seen_counts = target_users.rows.join(
        seen.groupBy("user_id").count(), "user_id", "left"
    )
    ranks = seen_counts.select(
        "user_id",
        F.explode(F.sequence(F.lit(1), F.zeroifnull("count") + n)).alias("place"),
    )
    candidates = join_lookup(ranks, ranked_movies, "place").join(
        seen, USER_MOVIE_KEY, "left_anti"
    )
    return top_per_group(candidates, ["user_id"], ["place"], n).select(
        "user_id", "rank", "movie_id", "raters"
    )


def find_top_overlaps(
    audiences: DataFrame, catalog: DataFrame, num_shards: int, num_blocks: int, n: int
) -> DataFrame:
    """Return each movie's `n` most similar movies per block, with their rater counts and shared user counts."""
    shard_grid = TileGrid(
        num_blocks, num_blocks, first_tile=F.col("shard") * num_blocks**2
    )
    sides = shard_grid.place_rows(audiences, "movie_id"), shard_grid.place_columns(
        audiences, "movie_id"
    )
    movies, others = (
        repartition_by_tile(side, num_shards * shard_grid.tile_count) for side in sides
    )
    counts = map_tiles(
        movies,
        others,
        _count_overlaps,
        f"{TILE_COLUMN} int, movie_id bigint, overlaps binary",
    )
    # With many shards there may be few blocks, so the summation uses a separate grid to keep every core busy.
    sum_grid = TileGrid(
        max(num_blocks, math.ceil(core_count(catalog.sparkSession) / num_blocks)),
        num_blocks,
    )
    tile_id = (
        hash_to_block("movie_id", sum_grid.row_blocks) * num_blocks
        + F.col(TILE_COLUMN) % num_blocks
    )
    counts = counts.withColumn(TILE_COLUMN, tile_id.cast("int"))

    def aggregate_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sum_and_take_top_n(batches, n)

    tiles = counts.unionByName(
        sum_grid.place_columns(catalog, "movie_id"), allowMissingColumns=True
    )
    schema = "movie_id bigint, similar_movie_id bigint, shared_users bigint, other_raters double"
    return (
        repartition_by_tile(tiles, sum_grid.tile_count)
        .groupBy(TILE_COLUMN)
        .applyInArrow(aggregate_tile, schema)
    )


def _count_overlaps(movies: pa.Table, others: pa.Table) -> pa.Table:
    # Build an inverted index of the other block: each user's movies form one contiguous run of `rated`.
    rater_ids = pc.list_flatten(others["audience"]).to_numpy()
    user_order = np.argsort(rater_ids)
    rated = np.repeat(
        others["slot"].to_numpy().astype(np.uint16),
        pc.list_value_length(others["audience"]),
    )[user_order]
    user_ids, run_lengths = np.unique(rater_ids, return_counts=True)
    run_starts = np.cumsum(run_lengths) - run_lengths

    packed = []
    num_slots = pc.max(others["slot"]).as_py() + 1
    for audience in movies["audience"]:
        run_indices = find_indices(user_ids, audience.values.to_numpy())
        run_indices = run_indices[run_indices >= 0]
        shared_counts = _count_in_runs(
            rated, run_starts[run_indices], run_lengths[run_indices], num_slots
        )
        overlaps = np.empty(np.count_nonzero(shared_counts), _OVERLAP)
        overlaps["slot"], overlaps["shared_users"] = (
            np.flatnonzero(shared_counts),
            shared_counts[shared_counts > 0],
        )
        packed.append(overlaps.tobytes())
    return movies.select([TILE_COLUMN, "movie_id"]).append_column(
        "overlaps", pa.array(packed)
    )


def _sum_and_take_top_n(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    """Sum a tile's overlap counts across shards and yield the `n` most similar movies for each movie.

    `batches` interleaves counts from any number of shards with the catalog rows of the tile's column block.
    """
    totals_by_movie, others = {}, []
    for batch in batches:
        others.append(batch.filter(batch["slot"].is_valid()))
        counts = batch.filter(batch["slot"].is_null())
        for movie_id, packed in zip(
            counts["movie_id"].to_pylist(), counts["overlaps"], strict=True
        ):
            overlaps = np.frombuffer(packed.as_buffer(), _OVERLAP)
            if len(overlaps):
                totals = totals_by_movie.get(movie_id, np.zeros(0, np.uint32))
                totals = totals_by_movie[movie_id] = np.pad(
                    totals, (0, max(0, int(overlaps["slot"][-1]) + 1 - len(totals)))
                )
                totals[overlaps["slot"]] += overlaps["shared_users"]

    others = pa.concat_batches(others).sort_by("slot")
    other_ids = others["movie_id"].to_numpy()
    other_raters = others["raters"].to_numpy()
    top_matches = []
    for movie_id, totals in totals_by_movie.items():
        indices = np.flatnonzero(totals)
        indices = indices[other_ids[indices] != movie_id]
        if len(indices) > n:
            indices = indices[
                _top_k_indices(
                    np.square(totals[indices], dtype=float) / other_raters[indices], n
                )
            ]
        shared_counts = totals[indices].astype(np.int64)
        top_matches.append(
            (
                np.full(len(indices), movie_id),
                other_ids[indices],
                shared_counts,
                other_raters[indices],
            )
        )
    if top_matches:
        column_names = ["movie_id", "similar_movie_id", "shared_users", "other_raters"]
        yield pa.record_batch(
            list(map(np.concatenate, zip(*top_matches, strict=True))),
            names=column_names,
        )


def _top_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` largest values, breaking ties by lowest index."""
    threshold = np.partition(values, -count)[-count]
    return np.concatenate(
        [np.flatnonzero(values > threshold), np.flatnonzero(values == threshold)]
    )[:count]


def _count_in_runs(
    rated: np.ndarray, starts: np.ndarray, lengths: np.ndarray, slots: int
) -> np.ndarray:
    """Count the occurrences of each slot within the given runs of `rated`."""
    counts = np.zeros(slots, np.int64)
    batch_starts = np.searchsorted(
        np.cumsum(lengths), np.arange(0, lengths.sum(), RATINGS_AT_ONCE)
    )
    for lo, hi in pairwise([*batch_starts, len(lengths)]):
        counts += np.bincount(
            rated[_run_positions(starts[lo:hi], lengths[lo:hi])], minlength=slots
        )
    return counts


def _run_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of all runs."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
