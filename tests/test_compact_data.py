"""Test that ratings are shuffled and staged compactly without changing their values."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelwise.operators import scoring
from reelwise.sources import delimited
from reelwise.sources.delivery import restore_source_files
from reelwise.sources.export import Export
from tests.support import make_df, collect_sorted_rows, write_export


@pytest.fixture
def interactions(spark):
    """Build interactions for 100 users and 20 movies, where each user rates every movie except `user_id % 20`."""
    pairs = spark.range(2_000, numPartitions=2).selectExpr(
        "id div 20 AS user_id", "id % 20 AS movie_id"
    )
    return pairs.filter("movie_id <> user_id % 20").withColumn(
        "weight", F.col("movie_id") % 5 + 1.0
    )


@pytest.fixture
def dealt_to_tiles(interactions, monkeypatch):
    """Record the DataFrames that are repartitioned by tile during a test."""
    original_repartition = type(interactions).repartitionById
    repartitioned_dfs = []

    def repartition_spy(df, *args):
        repartitioned_dfs.append(df)
        return original_repartition(df, *args)

    monkeypatch.setattr(type(interactions), "repartitionById", repartition_spy)
    return repartitioned_dfs


@pytest.fixture
def export(spark, tmp_path):
    # Synthetic data, including deliberately malformed lines.
    ratings = [
        f"{n % 70}::{n % 31}::{1 + n % 5}::{978_307_200 + n}" for n in range(3_000)
    ]
    ratings += ["", "u1::2::3::4", "1::2::3::4\r", "5::6::1::7\r8::9::2::7\n1::1"]
    rating_lines = [
        (line_number, "ratings.dat", line) for line_number, line in enumerate(ratings)
    ]
    return Export(
        spark,
        write_export(
            tmp_path,
            rating_lines=rating_lines,
            movie_lines=[(1, "1::Café (1999)::Drama")],
        ),
    )


def list_rating_files(delivery):
    return list(Path(urlparse(delivery.path("ratings")).path).glob("part-*"))


def test_excludes_seen_movies_without_shuffling_individual_interactions(
    spark, interactions, dealt_to_tiles
):
    users = make_df(spark, "user_factors", [(user, [1.0]) for user in range(100)])
    movies = make_df(spark, "movie_factors", [(movie, [2.0]) for movie in range(20)])
    recommendations = scoring.top_n_unseen(users, movies, interactions, tidy=True)
    assert collect_sorted_rows(recommendations) == [
        (user, 1, user % 20, 2.0) for user in range(100)
    ]
    assert [df.count() for df in dealt_to_tiles] == [100 + 2, 20]


@pytest.mark.parametrize("tidy", [False, True])
def test_seen_pairs_with_null_ids_are_ignored(spark, tidy):
    users = make_df(spark, "user_factors", [(2**62, [1.0]), (2**62 + 1, [1.0])])
    movies = make_df(spark, "movie_factors", [(1, [2.0]), (2, [1.0])])
    seen_pairs = make_df(
        spark, "user_id long, movie_id long", [(None, 1), (2**62, None), (2**62 + 1, 1)]
    )
    recommendations = scoring.top_n_unseen(users, movies, seen_pairs, n=1, tidy=tidy)
    assert collect_sorted_rows(recommendations) == [
        (2**62, 1, 1, 2.0),
        (2**62 + 1, 1, 2, 1.0),
    ]


@pytest.mark.parametrize("encoding", [delimited.UTF_8, delimited.LATIN_1])
def test_scratch_delivery_is_compressed_and_preserves_records(
    export, tmp_path, encoding
):
    scratch_delivery = restore_source_files(export, catalog_encoding=encoding)
    plain_delivery = restore_source_files(
        export, folder=str(tmp_path / "plain"), catalog_encoding=encoding
    )
    for source, expected_count in {"ratings": 3_005, "movies": 1, "users": 0}.items():
        records = collect_sorted_rows(scratch_delivery.scan(source))
        assert len(records) == expected_count and records == collect_sorted_rows(
            plain_delivery.scan(source)
        )
    scratch_bytes, plain_bytes = (
        sum(file.stat().st_size for file in list_rating_files(delivery))
        for delivery in (scratch_delivery, plain_delivery)
    )
    assert scratch_bytes < plain_bytes / 2


def test_compressed_files_are_split_at_line_limit(export, monkeypatch):
    monkeypatch.setattr(delimited, "LINES_PER_COMPRESSED_FILE", 1_000)
    assert len(list_rating_files(restore_source_files(export, ["ratings"]))) == 4
