"""Streaming jobs that answer dashboard lookups and attribute subsequent ratings to them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.dates import (
    DAY_SECONDS,
    MIN_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS,
    epoch_day,
    epoch_seconds,
)
from reelwise.jobs import gold
from reelwise.jobs.ingest import read_raw
from reelwise.jobs.tables import RAW_MOVIES
from reelwise.operators import serving
from reelwise.operators.catalog import deduplicate_movies
from reelwise.operators.cleaning import clean_movies, drop_incomplete_rows
from reelwise.operators.conversions import first_rating_within_a_day
from reelwise.operators.joins import semi_join
from reelwise.schemas import USER_MOVIE_KEY, RATING_COLUMNS
from reelwise.scratch import materialize
from reelwise.storage.batches import KeyedTable, LogTable
from reelwise.storage.database import Database
from reelwise.streaming.job import StreamJob

_RESPONSE_SCHEMA = (
    "request_id bigint, user_id bigint, status string, movie_id bigint, "
    "top_recommendation string, genres string, match_score double"
)
_IMPRESSION_SCHEMA = "request_id bigint, movie_id bigint, user_id bigint, rank int, shown_ts bigint, day bigint"
_RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint, day bigint"
_CONVERSION_SCHEMA = "request_id bigint, movie_id bigint, user_id bigint, rank int, first_ts bigint, rating double"


class LookupAnswers(StreamJob):
    """Answers each request once, using the top recommendation in the gold table at the time of arrival."""

    name = "lookup_answers"

    def __init__(self, database: Database, requests: DataFrame):
        super().__init__(database, requests.select("request_id", "user_id"))
        self.answers = LogTable(
            database, "lookup_answers", _RESPONSE_SCHEMA, keys=["request_id"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        movies = deduplicate_movies(clean_movies(read_raw(self.database, RAW_MOVIES)))
        self.answers.append(
            batch_id,
            serving.answer_with_top_pick(
                batch, _get_lists_for_requests(self.database, batch), movies
            ),
        )

    def result(self) -> DataFrame:
        return self.answers.read()


class LookupConversions(StreamJob):
    """Joins each impression to its first rating within a day, regardless of arrival order.

    A stream-stream join would keep both logs in the state store indefinitely, and pair all of a
    shared account's requests with all its ratings. Instead, both sides are stored in tables
    partitioned by day. Each micro-batch recomputes the matches for the impressions it can affect,
    so a late-arriving rating with an earlier event time replaces the existing match.
    """

    name = "lookup_conversions"

    def __init__(self, database: Database, requests: DataFrame, feed: DataFrame):
        ratings = drop_incomplete_rows(feed.select(RATING_COLUMNS))
        in_range_ratings = ratings.filter(
            F.col("ts").between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS + DAY_SECONDS)
        )
        super().__init__(
            database, requests.unionByName(in_range_ratings, allowMissingColumns=True)
        )
        keys = ["request_id", "movie_id"]
        self.showings = LogTable(
            database, "shown_movies", _IMPRESSION_SCHEMA, keys, partition_by="day"
        )
        self.ratings = LogTable(
            database, "received_ratings", _RATING_SCHEMA, partition_by="day"
        )
        self.conversions = KeyedTable(
            database, "lookup_conversions", _CONVERSION_SCHEMA, keys
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_request = F.col("request_id").isNotNull()
        requests = batch.filter(is_request).select(
            "request_id", "requested_at", "user_id", "top_n"
        )
        new_impressions = serving.shown_movies(
            requests, _get_lists_for_requests(self.database, requests)
        )
        shown_ts = F.floor(epoch_seconds(F.col("requested_at"))).cast("bigint")
        new_impressions = new_impressions.withColumns(
            {"shown_ts": shown_ts, "day": epoch_day(shown_ts)}
        ).drop("requested_at")
        new_ratings = batch.filter(~is_request).select(
            *RATING_COLUMNS, epoch_day(F.col("ts")).alias("day")
        )
        new_impressions = materialize(new_impressions)
        new_ratings = materialize(new_ratings)
        self.showings.append(batch_id, new_impressions)
        self.ratings.append(batch_id, new_ratings)

        impressions = materialize(
            new_impressions.unionByName(
                _read_join_candidates(
                    self.showings, new_ratings, other_day=-1, before=batch_id
                )
            )
        )
        ratings = _read_join_candidates(self.ratings, impressions, other_day=1)
        self.conversions.upsert(
            batch_id, first_rating_within_a_day(impressions, ratings)
        )

    def result(self) -> DataFrame:
        return self.conversions.read()


def _get_lists_for_requests(database: Database, requests: DataFrame) -> DataFrame:
    return semi_join(gold.served_lists(database), requests, "user_id")


def _read_join_candidates(
    log_table: LogTable, events: DataFrame, other_day: int, before: int | None = None
) -> DataFrame:
    """Read rows matching the events' (user, movie) keys from their day partitions and those offset by `other_day`."""
    days = events.agg(F.collect_set("day")).first()[0]
    return semi_join(
        log_table.read(before, partitions={*days, *(day + other_day for day in days)}),
        events,
        USER_MOVIE_KEY,
    )
