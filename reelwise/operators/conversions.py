"""Find the recommendation impressions that were rated within a day, using a forward as-of join.

Joining on user and movie would pair every request from a shared account with every one of its
ratings. Instead, both sides are deduplicated to one row per second and unioned into one timeline per
user, movie and day. A timeline holds at most three days' worth of seconds, regardless of traffic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.dates import DAY_SECONDS, epoch_day
from reelwise.operators.joins import join_lookup
from reelwise.schemas import USER_MOVIE_KEY


def first_rating_within_a_day(impressions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the `impressions` (user_id, movie_id, shown_ts, ...) followed by a rating within 0 to 86,400 seconds.

    Adds `first_ts`, the timestamp of the first such rating, and `rating`, the highest rating at that timestamp.
    """
    impression_events = (
        impressions.select(*USER_MOVIE_KEY, F.col("shown_ts").alias("ts"))
        .distinct()
        .withColumn("day", epoch_day(F.col("ts")))
    )
    # A rating can match impressions from the same day or the previous day.
    rating_day = epoch_day(F.col("ts"))
    rating_events = (
        ratings.groupBy(*USER_MOVIE_KEY, "ts")
        .agg(
            F.struct(
                F.col("ts").alias("first_ts"), F.max("rating").alias("rating")
            ).alias("answer")
        )
        .withColumn("day", F.explode(F.array(rating_day, rating_day - 1)))
    )
    timeline = impression_events.unionByName(
        rating_events, allowMissingColumns=True
    ).withColumn("is_showing", F.col("answer").isNull())

    latest_first_window = Window.partitionBy(*USER_MOVIE_KEY, "day").orderBy(
        F.desc("ts"), "is_showing"
    )
    next_rating = F.last("answer", ignorenulls=True).over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    conversions = (
        timeline.withColumn("answer", next_rating)
        .filter(
            F.col("is_showing")
            & (F.col("answer.first_ts") - F.col("ts") <= DAY_SECONDS)
        )
        .select(*USER_MOVIE_KEY, F.col("ts").alias("shown_ts"), "answer.*")
    )
    return join_lookup(impressions, conversions, [*USER_MOVIE_KEY, "shown_ts"])
