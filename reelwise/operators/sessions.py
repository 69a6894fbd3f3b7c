"""Sessionization of each user's ratings by inactivity gap.

A window partitioned by user would sort a shared account's entire history in one task, so time is
bucketed at two levels instead. A *slot* is short enough that its ratings always share a session, so they
aggregate to one row of totals and distinct movies. A *span* is a fixed number of slots. Sessions are
numbered within each span, and a window over the span aggregates then offsets those numbers per user.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelwise.functions.numbers import floor_div
from reelwise.operators.spreading import repartition_by_size
from reelwise.schemas import RATING_COLUMNS

SESSION_GAP_SECONDS = 1_800
SLOTS_PER_SPAN = 4_096


def sessionize_ratings(
    ratings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per user and session. A rating more than `gap_seconds` after the previous one starts a new session.

    Expects complete ratings. Exact duplicates are counted once.
    """
    row_count = ratings.count()
    slot = floor_div(F.col("ts"), gap_seconds + 1).alias("slot")
    bucketed = repartition_by_size(
        ratings.select(*RATING_COLUMNS, slot), "user_id", "slot", size=row_count
    ).distinct()
    totals = F.count("*").alias("count"), F.sum("rating").alias("sum")
    slot_summary = F.struct(*totals, F.collect_set("movie_id").alias("ids"))
    slots = bucketed.groupBy("user_id", "slot").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        slot_summary.alias("contents"),
    )
    slots = repartition_by_size(
        slots.withColumn("span", floor_div(F.col("slot"), SLOTS_PER_SPAN)),
        "user_id",
        "span",
        size=row_count,
    )
    # Take each slot's totals from its first exploded row only, to avoid double counting.
    session_movies = _assign_session_numbers(slots, gap_seconds).select(
        "*", F.posexplode("contents.ids").alias("position", "movie_id")
    )
    rating_count, rating_sum = (
        F.sum(F.when(F.col("position") == 0, F.col("contents")[name]))
        for name in ("count", "sum")
    )
    # Pre-aggregate so that a session of any length shuffles at most one row per span and movie.
    session_movies = session_movies.groupBy(
        "user_id", "span", "session_no", "movie_id"
    ).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        rating_count.alias("count"),
        rating_sum.alias("sum"),
    )
    by_session = repartition_by_size(
        session_movies, "user_id", "session_no", size=row_count
    ).groupBy("user_id", "session_no")
    return by_session.agg(
        F.min("first_ts").alias("start_ts"),
        F.max("last_ts").alias("end_ts"),
        F.sum("count").alias("total_ratings"),
        F.count_distinct("movie_id").alias("unique_movies"),
        (F.sum("sum") / F.sum("count")).alias("avg_rating"),
    )


def _assign_session_numbers(slots: DataFrame, gap_seconds: int) -> DataFrame:
    span_window = Window.partitionBy("user_id", "span").orderBy("slot")
    slots = slots.withColumn(
        "opens", _seconds_since_previous(span_window) > gap_seconds
    )
    slots = slots.withColumn("pauses", F.count_if("opens").over(span_window))

    user_window = Window.partitionBy("user_id").orderBy("span")
    cumulative_sessions = F.sum(F.col("opens").cast("int") + F.col("pauses")).over(
        user_window
    )
    span_offsets = (
        slots.groupBy("user_id", "span")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max("pauses").alias("pauses"),
        )
        .withColumn(
            "opens",
            F.coalesce(_seconds_since_previous(user_window) > gap_seconds, F.lit(True)),
        )
        .select(
            "user_id",
            "span",
            (cumulative_sessions - F.col("pauses")).alias("first_session"),
        )
    )
    session_no = (F.col("first_session") + F.col("pauses")).cast("int")
    return slots.join(span_offsets, ["user_id", "span"]).withColumn(
        "session_no", session_no
    )


def _seconds_since_previous(window: WindowSpec) -> Column:
    """Return the seconds since the previous row's `last_ts`, or null for the first row or on 64-bit overflow."""
    return F.try_subtract("first_ts", F.lag("last_ts").over(window))
