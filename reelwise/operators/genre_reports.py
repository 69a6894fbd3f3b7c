"""User counts and rating statistics by genre. Each clean rating counts once for each of its movie's genres."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.numbers import bit_mask, floor_div
from reelwise.operators.catalog import movie_decades, movie_genres
from reelwise.operators.joins import Lookup, join_lookup
from reelwise.operators.ordering import with_global_row_number
from reelwise.operators.totals import (
    roll_up_totals,
    avg_rating,
    rating_totals,
    total_ratings,
)
from reelwise.scratch import materialize_as_parquet
from reelwise.session import max_shuffle_partitions

# Spark coalesces small buckets into one task at no cost, whereas splitting a large one scatters its users again.
USER_BUCKETS_PER_TASK = 8

_BIT_POSITION_COLUMNS = ["word", "bit"]


def genre_decade_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute counts and average rating per genre and release decade, with per-genre totals under decade 'all'."""
    decade_with_rollup = F.explode(F.array("decade", F.lit("all")))
    movie_groups = Lookup(
        movie_genres(movies)
        .join(movie_decades(movies), "movie_id")
        .withColumn("decade", decade_with_rollup)
    )
    group_columns = ["genre", "decade"]

    totals = roll_up_totals(
        movie_groups.join(rating_totals(ratings, "movie_id"), "movie_id"),
        *group_columns,
        unique_movies=F.count("*")
    )
    user_counts = _count_distinct_users(ratings, movie_groups.rows, group_columns)
    return totals.join(user_counts, group_columns).select(
        *group_columns, total_ratings(), "unique_users", "unique_movies", avg_rating()
    )


def _count_distinct_users(
    ratings: DataFrame, movie_groups: DataFrame, group_columns: list[str]
) -> DataFrame:
    """Count the distinct users per group with bitmaps, since distinct counts are not additive across movies.

    Each group is one bit, so a user needs one word per 64 groups.
    """
    numbered_groups = with_global_row_number(
        movie_groups.select(group_columns).distinct(), group_columns
    )
    bit_positions = Lookup(
        numbered_groups.select(
            *group_columns, floor_div(F.col("position"), 64), F.pmod("position", 64)
        ).toDF(*group_columns, *_BIT_POSITION_COLUMNS)
    )
    movie_bitmaps = (
        bit_positions.join(movie_groups, group_columns)
        .groupBy("movie_id", "word")
        .agg(F.bit_or(bit_mask(F.col("bit"))).alias("bits"))
    )
    user_bitmaps = (
        join_lookup(ratings, movie_bitmaps, "movie_id")
        .groupBy("user_id", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    users_per_bit = F.array(*[F.sum(F.getbit("bits", F.lit(bit))) for bit in range(64)])
    counts = user_bitmaps.groupBy("word").agg(users_per_bit.alias("users"))
    return counts.select(
        "word", F.posexplode("users").alias("bit", "unique_users")
    ).join(bit_positions.hinted, _BIT_POSITION_COLUMNS)


def user_demographic_groups(users: DataFrame) -> DataFrame:
    """Unpivot each user's gender, age band and occupation into distinct (`attribute`, `value`) rows."""
    demographics = users.select(
        "user_id",
        "gender",
        (floor_div(F.col("age"), 10) * 10).cast("string").alias("age_band"),
        F.col("occupation").cast("string"),
    )
    return (
        demographics.unpivot("user_id", None, "attribute", "value").dropna().distinct()
    )


def demographic_genre_ratings(
    ratings: DataFrame, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute rating count, distinct users and average rating per demographic group and genre."""
    # Materialize because a join with too many users to broadcast reads the totals twice, first to size its tasks.
    user_totals = materialize_as_parquet(
        _user_genre_totals(_cluster_by_user(ratings), movies)
    )
    demographic_totals = join_lookup(
        user_totals, user_demographic_groups(users), "user_id"
    )
    group_columns = ["attribute", "value", "genre"]
    totals = roll_up_totals(
        demographic_totals, *group_columns, unique_users=F.count("*")
    )
    return totals.select(*group_columns, total_ratings(), "unique_users", avg_rating())


def _cluster_by_user(ratings: DataFrame) -> DataFrame:
    """Co-locate each user's ratings so that a task can pre-aggregate them before the per-genre rows are shuffled.

    Without this, partial aggregation gets less effective as the table grows. Spark splits a hot user's skewed bucket.
    """
    num_buckets = USER_BUCKETS_PER_TASK * max_shuffle_partitions(ratings.sparkSession)
    bucket = F.pmod(F.xxhash64("user_id"), num_buckets).alias("bucket")
    return ratings.select(bucket, "user_id", "movie_id", "rating").hint(
        "rebalance", num_buckets, "bucket"
    )


def user_genre_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rank each user's genres by rating count, with each genre's average rating and share of the user's ratings."""
    user_rating_counts = ratings.groupBy("user_id").agg(
        F.count("*").alias("all_ratings")
    )
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("rating_count"), "genre")
    return (
        _user_genre_totals(ratings, movies)
        .join(user_rating_counts, "user_id")
        .select(
            "user_id",
            "genre",
            F.row_number().over(rank_window).alias("rank"),
            total_ratings(),
            avg_rating(),
            (F.col("rating_count") / F.col("all_ratings")).alias("share"),
        )
    )


def _user_genre_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate ratings to one row per user and genre, regardless of how many ratings a user has."""
    return rating_totals(
        join_lookup(ratings, movie_genres(movies), "movie_id"), "user_id", "genre"
    )
