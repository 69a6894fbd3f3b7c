"""Reports on the distribution of cleaned ratings by rating value, user and month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.numbers import power_of_two_floor
from reelwise.operators.ordering import with_running_total
from reelwise.operators.totals import (
    roll_up_totals,
    avg_rating,
    rating_totals,
    total_ratings,
)
from reelwise.scratch import materialize


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Return the rating, user and movie counts, share and cumulative share for each rating value."""
    counts = materialize(
        ratings.groupBy("rating").agg(
            F.count("*").alias("total_ratings"),
            F.count_distinct("user_id").alias("unique_users"),
            F.count_distinct("movie_id").alias("unique_movies"),
        )
    )
    grand_total = counts.agg(F.sum("total_ratings")).scalar()
    return with_running_total(
        counts, ["rating"], F.col("total_ratings"), "so_far"
    ).select(
        *counts.columns,
        (F.col("total_ratings") / grand_total).alias("share"),
        (F.col("so_far") / grand_total).alias("cumulative_share"),
    )


def user_activity_distribution(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Bucket users by rating count (0, 1, 2, 4, 8, ...), including both raters and registered users."""
    registered = users.select("user_id", F.lit(True).alias("registered")).distinct()
    all_users = (
        rating_totals(ratings, "user_id")
        .join(registered, "user_id", "full")
        .fillna({"rating_count": 0})
    )
    bands = all_users.groupBy(
        power_of_two_floor(F.col("rating_count")).alias("band")
    ).agg(
        F.count("*").alias("users_count"),
        F.count("registered").alias("registered_users"),
        F.sum("rating_count").alias("total_ratings"),
        F.avg(avg_rating()).alias("avg_user_rating"),
    )
    # The window is unpartitioned, but there are at most 64 bands.
    share = F.try_divide(
        "total_ratings", F.sum("total_ratings").over(Window.partitionBy())
    )
    return bands.select(
        "band",
        "users_count",
        "registered_users",
        "total_ratings",
        share.alias("rating_share"),
        "avg_user_rating",
    )


def monthly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Return the rating volume, average rating, and active, new and retained user counts per calendar month.

    Both windows run over monthly aggregates, so a window partition has under 120,000 rows (years 1 to 9999).
    """
    dated_ratings = ratings.filter(F.col("rating_date").isNotNull())
    user_months = rating_totals(
        dated_ratings, "user_id", F.trunc("rating_date", "month").alias("month_start")
    )
    last_active = F.lag("month_start").over(
        Window.partitionBy("user_id").orderBy("month_start")
    )
    monthly_totals = roll_up_totals(
        user_months.withColumn("last_active", last_active),
        "month_start",
        active_users=F.count("*"),
        new_users=F.count_if(F.col("last_active").isNull()),
        retained_users=F.count_if(
            F.add_months("last_active", 1) == F.col("month_start")
        ),
    )
    cumulative_ratings = (
        F.sum("rating_count")
        .over(Window.orderBy("month_start"))
        .alias("cumulative_ratings")
    )
    return monthly_totals.select(
        "month_start",
        total_ratings(),
        avg_rating(),
        "active_users",
        "new_users",
        "retained_users",
        cumulative_ratings,
    )
