"""Streaming jobs that maintain tables from the live rating feed."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.dates import DAY_SECONDS, epoch_seconds, is_in_date_range
from reelwise.operators.cleaning import (
    clean_ratings,
    drop_incomplete_rows,
    typed_ratings,
    with_rating_date,
)
from reelwise.operators.joins import Lookup
from reelwise.operators.movie_reports import (
    DAYS_PER_WEEK,
    trending_titles,
    with_window_starts,
)
from reelwise.operators.totals import (
    roll_up_totals,
    avg_rating,
    rating_totals,
    total_ratings,
)
from reelwise.schemas import RATING_COLUMNS
from reelwise.scratch import materialize
from reelwise.session import ROCKSDB_STATE_SETTINGS
from reelwise.storage.batches import BATCH_ID, KeyedTable, LogTable
from reelwise.storage.database import Database
from reelwise.storage.ratings_table import RatingsTable
from reelwise.streaming.job import StreamJob

CLEAN_FEED_RATINGS = "clean_feed_ratings"

_DATED_RATING_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, ts bigint, rating_date date"
)
_DAILY_TOTALS_SCHEMA = (
    "rating_date date, movie_id bigint, rating_count bigint, rating_sum double"
)
_DAILY_STATS_SCHEMA = f"{_DAILY_TOTALS_SCHEMA}, avg_rating double, late_rows bigint"
_TRENDING_SCHEMA = (
    "window_start date, rank int, title string, total_ratings bigint, avg_rating double"
)
_MOVIE_DAY_KEY = ["rating_date", "movie_id"]


class CleanFeed(StreamJob):
    """Store the feed's complete, deduplicated ratings. Duplicates are dropped no matter how late they arrive.

    This requires state for every rating. The on-disk state store costs one lookup per row, whereas
    deduplicating against the table would scan every month that has a late-arriving row.
    """

    name = "clean_feed"
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, database: Database, feed_df: DataFrame):
        ratings_df = drop_incomplete_rows(feed_df.select(RATING_COLUMNS))
        super().__init__(
            database,
            with_rating_date(
                ratings_df.mapInArrow(
                    _drop_local_duplicates, ratings_df.schema
                ).dropDuplicates()
            ),
        )
        self.ratings = LogTable(database, CLEAN_FEED_RATINGS, _DATED_RATING_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ratings.append(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.ratings.read()


def _drop_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit skew: streaming `dropDuplicates` shuffles all copies of a row to one task."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


class UserFeatures(StreamJob):
    """Maintain each user's rating count, average rating and latest rating timestamp from the feed's typed ratings."""

    name = "user_features"
    output_mode = "update"

    def __init__(self, database: Database, feed_df: DataFrame):
        features_df = (
            typed_ratings(feed_df, "ts")
            .groupBy("user_id")
            .agg(
                F.count("*").alias("rating_count"),
                F.avg("rating").alias("avg_rating"),
                F.max("ts").alias("last_ts"),
            )
        )
        super().__init__(database, features_df)
        self.features = KeyedTable(
            database, "live_user_features", features_df.schema, keys=["user_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.features.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.features.read()


class DailyMovieRatings(StreamJob):
    """Aggregate deduplicated ratings by movie and day, routing late-arriving events to a separate table.

    Lateness is based on each row's own event time and arrival time. A watermark depends on other rows,
    so a single future-dated rating would make all others late. On-time rows are recent, so they are
    deduplicated against the last few days of a table and no streaming state accumulates.
    """

    name = "daily_movie_ratings"

    def __init__(
        self,
        database: Database,
        feed_df: DataFrame,
        allowed_delay_seconds: int = DAY_SECONDS,
    ):
        events_df = with_rating_date(
            drop_incomplete_rows(feed_df).filter(is_in_date_range(F.col("ts")))
        )
        delay_seconds = epoch_seconds(F.col("received_at")) - F.col("ts")
        super().__init__(
            database,
            events_df.withColumn("is_late", delay_seconds > allowed_delay_seconds),
        )
        self.late = LogTable(
            database, "late_ratings", events_df.schema, keys=["feed_id"]
        )
        self.on_time = RatingsTable(database, "on_time_ratings")
        self.on_time.create(f"{_DATED_RATING_SCHEMA}, {BATCH_ID} bigint")
        self.days = KeyedTable(
            database, "daily_movie_ratings", _DAILY_STATS_SCHEMA, _MOVIE_DAY_KEY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        late_df = batch_df.filter("is_late").drop("is_late")
        self.late.append(batch_id, late_df)
        # Each stored rating keeps the ID of the batch that first wrote it, so a retry finds the same new rows.
        on_time_df = clean_ratings(batch_df.filter(~F.col("is_late"))).withColumn(
            BATCH_ID, F.lit(batch_id).cast("bigint")
        )
        self.on_time.add(self.on_time.missing(on_time_df))
        new_df = self.on_time.on_days_of(on_time_df).filter(F.col(BATCH_ID) == batch_id)

        prior_df = self.days.read(
            before=batch_id, matching=batch_df.select(_MOVIE_DAY_KEY)
        )
        late_counts_df = late_df.groupBy(_MOVIE_DAY_KEY).agg(
            F.count("*").alias("late_rows")
        )
        increments_df = rating_totals(new_df, *_MOVIE_DAY_KEY).unionByName(
            late_counts_df, allowMissingColumns=True
        )
        combined_df = prior_df.unionByName(increments_df, allowMissingColumns=True)
        totals_df = roll_up_totals(
            combined_df, *_MOVIE_DAY_KEY, late_rows=F.sum("late_rows")
        ).fillna(0, ["rating_count", "late_rows"])
        self.days.upsert(batch_id, totals_df.select("*", avg_rating()))

    def result(self) -> DataFrame:
        return self.days.read().select(
            *_MOVIE_DAY_KEY, total_ratings(), "avg_rating", "late_rows"
        )


class TrendingTitles(StreamJob):
    """Maintain the `n` most-rated titles per sliding one-week window, streaming from the `CleanFeed` output table.

    Spark aggregates by movie and day. Each batch re-ranks only the windows containing an updated day,
    so a late rating corrects past windows without recomputing the others.
    """

    name = "trending_titles"
    output_mode = "update"

    def __init__(self, database: Database, movies: DataFrame, n: int = 10):
        ratings_df = database.stream(CLEAN_FEED_RATINGS).filter(
            F.col("rating_date").isNotNull()
        )
        super().__init__(database, rating_totals(ratings_df, *_MOVIE_DAY_KEY))
        self._movies, self._n = movies, n
        self.days = KeyedTable(
            database, "trending_daily_totals", _DAILY_TOTALS_SCHEMA, _MOVIE_DAY_KEY
        )
        self.charts = KeyedTable(
            database, "trending_titles", _TRENDING_SCHEMA, ["window_start", "rank"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        self.days.upsert(batch_id, updates_df)

        affected_windows = Lookup(
            with_window_starts(updates_df).select("window_start").distinct()
        )
        window_dates = F.explode(
            F.sequence("window_start", F.date_add("window_start", DAYS_PER_WEEK - 1))
        )
        daily_totals_df = self.days.read(
            matching=affected_windows.rows.select(window_dates.alias("rating_date"))
        )
        windowed_df = affected_windows.join(
            with_window_starts(daily_totals_df), "window_start", "left_semi"
        )
        self.charts.upsert(
            batch_id, trending_titles(windowed_df, self._movies, self._n)
        )

    def result(self) -> DataFrame:
        return self.charts.read()
