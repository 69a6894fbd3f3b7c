"""Test that task memory and shuffle volume stay bounded as the ratings grow, without changing the results."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from reelwise.operators import (
    audiences,
    cleaning,
    genre_reports,
    joins,
    sessions,
    spreading,
)
from tests.brute_force import assert_same_vectors, collect_vectors
from tests.support import make_df, physical_plan, collect_sorted_rows


@pytest.fixture
def ratings(spark):
    """Build ratings of eight movies by 90 users, with one to six ratings per user."""
    user_positions = [
        (user, position) for user in range(90) for position in range(1 + user % 6)
    ]
    return make_df(
        spark,
        "ratings",
        [
            (2**33 + u, (u // 2 + 3 * p) % 8, 1.0 + (u + p) % 5, 1_000 * p)
            for u, p in user_positions
        ],
    )


@pytest.fixture
def user_checkpoints(ratings, monkeypatch):
    """Record the user vector DataFrames that are checkpointed during a test."""
    original_checkpoint = type(ratings).checkpoint
    checkpointed_dfs = []

    def checkpoint_spy(df):
        if {"user_id", "features"} <= set(df.columns):
            checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(type(ratings), "checkpoint", checkpoint_spy)
    return checkpointed_dfs


def spy_on_calls(monkeypatch, target, name):
    """Wrap a function in a pass-through spy and return a list that records each call's positional arguments."""
    original, calls = getattr(target, name), []

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def test_large_lookup_prefilter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2_048)
    lookup = joins.Lookup(
        spark.range(0, 9_000, 45).select(F.col("id").cast("int").alias("word"))
    )
    candidate_keys = {
        word
        for (word,) in lookup.screen(
            spark.range(9_000).toDF("word"), ["word"]
        ).collect()
    }
    assert set(range(0, 9_000, 45)) <= candidate_keys and len(candidate_keys) < 500


def test_counts_unique_users_for_many_genres_without_count_distinct(spark, ratings):
    genres_by_movie = {
        movie: [f"genre {i}" for i in range(9 * movie, 9 * movie + 20)]
        for movie in range(8)
    }
    movies = make_df(
        spark,
        "movies",
        [
            (movie, f"Film (19{movie}5)", "|".join(genres))
            for movie, genres in genres_by_movie.items()
        ],
    )
    report = genre_reports.genre_decade_ratings(ratings, cleaning.clean_movies(movies))
    expected = {}
    for user, movie, *_ in collect_sorted_rows(ratings):
        for group_key in [
            (genre, decade)
            for genre in genres_by_movie[movie]
            for decade in (f"19{movie}0", "all")
        ]:
            expected.setdefault(group_key, set()).add(user)
    assert "count(distinct" not in physical_plan(report)
    assert {row[:2]: row.unique_users for row in report.collect()} == {
        key: len(users) for key, users in expected.items()
    }


def test_popular_movie_overlaps_are_counted_in_batches(monkeypatch):
    slots = list(range(12))
    all_users = np.arange(40_000)
    movies = pa.table(
        {
            "tile": [0] * 12,
            "movie_id": slots,
            "slot": slots,
            "audience": [all_users] * 12,
        }
    )
    batch_calls = spy_on_calls(monkeypatch, audiences, "_run_positions")
    for packed in audiences._count_overlaps(movies, movies)["overlaps"].to_pylist():
        assert np.frombuffer(packed, audiences._OVERLAP).tolist() == [
            (slot, 40_000) for slot in slots
        ]
    assert max(lengths.sum() for _, lengths in batch_calls) < 150_000


def test_neighbour_scores_are_aggregated_without_shuffling_candidates(spark, ratings):
    neighbours = make_df(
        spark,
        "movie_id long, similar_movie_id long, similarity double",
        [(1, 2, 0.5), (3, 2, 0.25)],
    )
    plan = physical_plan(audiences.recommend_from_neighbours(ratings, neighbours))
    assert not re.search(r"hashpartitioning\(user_id#\w+, candidate", plan)


def test_sessionization_partition_count_scales_with_input_size(ratings, monkeypatch):
    expected = collect_sorted_rows(sessions.sessionize_ratings(ratings))
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 15)
    result = sessions.sessionize_ratings(ratings)
    assert "Aggregate" not in physical_plan(result).split("Exchange")[-1]
    assert (
        collect_sorted_rows(result) == expected
        and result.rdd.getNumPartitions() >= 315 / 15
    )
