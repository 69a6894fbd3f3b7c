"""Test that the demographic report scans ratings once, limits shuffle volume and handles skewed users."""

import math

from reelwise.operators import cleaning, genre_reports, joins
from reelwise.plans import reports
from reelwise.session import temporary_settings
from tests.support import make_df, collect_sorted_rows, stages_run, write_export


def test_ratings_are_scanned_once_when_users_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 200)
    ratings = [(ts % 10, 1, 4.0, ts) for ts in range(5_000)]
    users = [(user, "F", 30, 1, "00000") for user in range(10)]
    export_dir = write_export(
        tmp_path, ratings=ratings, users=users, movies=[(1, "Film", "Drama")]
    )
    with stages_run(spark) as stages:
        report = collect_sorted_rows(
            reports.demographic_genre_ratings(spark, export_dir)
        )
    assert [row[3:] for row in report] == [(5_000, 10, 4.0)] * 3
    assert sum(stage.inputRecords() for stage in stages) < 1.1 * len(ratings)


def test_unclustered_ratings_are_not_shuffled_once_per_genre(spark):
    ratings = spark.range(0, 4_000, 1, 40).selectExpr(
        "id % 100 AS user_id", "1L AS movie_id", "4D AS rating"
    )
    movies = cleaning.clean_movies(
        make_df(spark, "movies", [(1, "Film", "Action|Comedy|Drama|War")])
    )
    users = make_df(
        spark, "users", [(user, "F", 30, 1, "00000") for user in range(100)]
    )
    with stages_run(spark) as stages:
        report = collect_sorted_rows(
            genre_reports.demographic_genre_ratings(ratings, movies, users)
        )
    assert [row[3:] for row in report] == [(4_000, 100, 4.0)] * 12
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.5 * 4_000


def test_skewed_user_ratings_are_split_across_partitions(spark):
    ratings = spark.range(0, 40_000, 1, 20).selectExpr(
        "7L AS user_id", "id AS movie_id", "4D AS rating"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    ):
        partitioned_ratings = (
            genre_reports._cluster_by_user(ratings)
            .selectExpr("*", "spark_partition_id() AS task")
            .toPandas()
        )
    assert partitioned_ratings["task"].value_counts().max() <= 40_000 / 4
