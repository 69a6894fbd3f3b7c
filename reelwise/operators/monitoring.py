"""Monitoring for rating anomalies that could bias a model: duplicate deliveries, bursts and shared or bot accounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.dates import DAY_SECONDS, HOUR_SECONDS, epoch_seconds
from reelwise.functions.numbers import floor_div
from reelwise.operators.cleaning import drop_incomplete_rows, is_complete
from reelwise.operators.joins import join_lookup, anti_join
from reelwise.operators.totals import (
    roll_up_totals,
    avg_rating,
    rating_totals,
    total_ratings,
)
from reelwise.schemas import USER_MOVIE_KEY, RATING_COLUMNS
from reelwise.scratch import materialize, materialize_as_parquet

# Accounts with at least MIN_RATINGS ratings are flagged if they exceed either threshold below.
MIN_RATINGS = 20
MAX_RATINGS_PER_MOVIE = 2.0
MAX_MEAN_DEVIATION = 1.5


def delivery_quality(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Count feed records per arrival date, split into incomplete, duplicate and new ratings.

    A duplicate is already in `history` or was delivered earlier. Late and future-dated records are counted independently.
    """
    arrival_date = F.col("received_at").cast("date").alias("received_on")
    delay_seconds = epoch_seconds(F.col("received_at")) - F.col("ts")
    delivery_counts = feed.groupBy(arrival_date).agg(
        F.count("*").alias("deliveries"),
        F.count_if(~is_complete(feed)).alias("incomplete"),
        F.count_if(delay_seconds > DAY_SECONDS).alias("over_a_day_late"),
        F.count_if(delay_seconds < 0).alias("from_the_future"),
    )
    first_arrivals = (
        drop_incomplete_rows(feed)
        .groupBy(RATING_COLUMNS)
        .agg(F.min("received_at").alias("received_at"))
    )
    new_counts = (
        anti_join(first_arrivals, history, RATING_COLUMNS)
        .groupBy(arrival_date)
        .agg(F.count("*").alias("new_ratings"))
    )
    duplicate_count = F.col("deliveries") - F.col("incomplete") - F.col("new_ratings")
    return (
        delivery_counts.join(new_counts, "received_on", "left")
        .fillna({"new_ratings": 0})
        .withColumn("repeats", duplicate_count)
    )


def detect_rating_bursts(
    ratings: DataFrame, min_ratings: int = 8, deviations: float = 6.0
) -> DataFrame:
    """Find hours in which a movie received far more ratings than expected from its popularity and that hour's traffic.

    Expects cleaned ratings. `surprise` is the z-score of the observed count under a Poisson model.
    """
    movie_hour_totals = materialize(
        rating_totals(
            ratings,
            "movie_id",
            floor_div(F.col("ts"), HOUR_SECONDS).alias("epoch_hour"),
        )
    )
    movie_totals = roll_up_totals(movie_hour_totals, "movie_id").select(
        "movie_id",
        F.col("rating_count").alias("movie_total"),
        avg_rating().alias("usual_rating"),
    )
    hour_totals = movie_hour_totals.groupBy("epoch_hour").agg(
        F.sum("rating_count").alias("hour_total")
    )
    candidates = movie_hour_totals.filter(F.col("rating_count") >= min_ratings)
    candidates = join_lookup(
        join_lookup(candidates, movie_totals, "movie_id"), hour_totals, "epoch_hour"
    )

    expected = (
        F.col("movie_total")
        / movie_hour_totals.agg(F.sum("rating_count")).scalar()
        * F.col("hour_total")
    )
    return (
        candidates.select(
            "movie_id",
            "epoch_hour",
            total_ratings(),
            avg_rating(),
            "usual_rating",
            expected.alias("expected"),
        )
        .withColumn(
            "surprise",
            (F.col("total_ratings") - F.col("expected")) / F.sqrt("expected"),
        )
        .filter(F.col("surprise") >= deviations)
    )


def detect_suspicious_raters(ratings: DataFrame) -> DataFrame:
    """Return accounts whose cleaned ratings suggest shared, automated or malicious use, with the `reasons`.

    `mean_deviation` is the mean absolute difference between the user's average rating of a movie
    and that movie's mean, in which every user has equal weight.
    """
    user_movie_ratings = materialize_as_parquet(
        rating_totals(ratings, *USER_MOVIE_KEY).select(
            *USER_MOVIE_KEY, "rating_count", avg_rating().alias("opinion")
        )
    )
    movie_means = user_movie_ratings.groupBy("movie_id").agg(
        F.avg("opinion").alias("consensus")
    )
    user_stats = (
        join_lookup(user_movie_ratings, movie_means, "movie_id")
        .groupBy("user_id")
        .agg(
            F.sum("rating_count").alias("total_ratings"),
            F.count("*").alias("unique_movies"),
            F.avg(F.abs(F.col("opinion") - F.col("consensus"))).alias("mean_deviation"),
            (F.min("opinion") == F.max("opinion")).alias("is_constant"),
        )
    )
    eligible_users = user_stats.filter(
        F.col("total_ratings") >= MIN_RATINGS
    ).withColumn("reasons", _suspicion_reasons())
    return eligible_users.filter(F.col("reasons") != "").drop("is_constant")


def _suspicion_reasons() -> Column:
    return F.concat_ws(
        ",",
        F.when(
            F.col("total_ratings") > MAX_RATINGS_PER_MOVIE * F.col("unique_movies"),
            "rates_over_and_over",
        ),
        F.when(F.col("is_constant"), "always_the_same_stars"),
        F.when(F.col("mean_deviation") > MAX_MEAN_DEVIATION, "far_from_everyone"),
    )
