"""Test that streaming jobs produce the same tables regardless of micro-batch boundaries, failures and restarts."""

from contextlib import contextmanager
from datetime import datetime
from math import inf, isfinite

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelwise import schemas
from reelwise.cli import main
from reelwise.jobs import tables
from reelwise.operators.cleaning import rated_pairs
from reelwise.plans import files, streams
from reelwise.plans.inputs import Inputs
from reelwise.session import temporary_settings
from reelwise.storage import batches
from reelwise.storage.database import Database
from reelwise.streaming.feed import (
    CleanFeed,
    DailyMovieRatings,
    TrendingTitles,
    UserFeatures,
)
from reelwise.streaming.ingest import RatingFileIngest
from reelwise.streaming.lookups import LookupAnswers, LookupConversions
from tests import awkward
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    corrupt_files,
    get_table_folder,
    reopen_database,
    collect_sorted_rows,
    run_duckdb_sql,
)

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


class IncrementalExport(Inputs):
    """An export whose streaming source tables start empty and receive one Parquet file at a time."""

    def deliver(self, table, rows):
        folder = self.folder / f"{table}.parquet"
        pq.write_table(
            make_arrow_table(schemas.TABLES[table], rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )


@pytest.fixture
def inbox(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_BEFORE_COMPACTION", 1)
    for table in ("rating_lines", "rating_feed", "lookup_requests"):
        (tmp_path / f"{table}.parquet").mkdir()
    return IncrementalExport(spark, tmp_path)


@pytest.fixture
def database(spark, awkward_export):
    return Inputs(spark, awkward_export).database()


@contextmanager
def stopping_within_append(number):
    """Fail the stream on append `number` (1-based) after writing about half its rows. Earlier appends succeed."""
    original_append, calls = Database.append, []

    def failing_append(self, table, df, partitions):
        calls.append(table)
        if len(calls) < number:
            return original_append(self, table, df, partitions)
        original_append(self, table, df.filter(F.xxhash64(*df.columns) > 0), partitions)
        raise ConnectionError("lost the cluster")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the cluster"
    ):
        patch.setattr(Database, "append", failing_append)
        yield


def run_with_restarts(make_job, database, source, input_batches, appends_per_batch):
    """Process each batch with a new job instance, first injecting a failure into each append of the second batch."""
    for index, batch in enumerate(input_batches):
        for table, rows in batch.items():
            source.deliver(table, rows)
        for number in range(1, appends_per_batch + 1) if index == 1 else ():
            with stopping_within_append(number):
                make_job(database).catch_up()
        database = reopen_database(database)
        job = make_job(database)
        job.catch_up()
    return job


def split_into_three_batches(table):
    return [{table: awkward.TABLES[table][start::3]} for start in range(3)]


@pytest.mark.parametrize(
    ("job_class", "table", "appends", "sql"),
    [
        (CleanFeed, "rating_feed", 1, streams.STREAM_CLEAN_RATINGS_SQL),
        (UserFeatures, "rating_feed", 1, streams.STREAM_USER_FEATURES_SQL),
        (LookupAnswers, "lookup_requests", 1, streams.STREAM_SERVE_LOOKUPS_SQL),
    ],
    ids=["clean_feed", "user_features", "lookup_answers"],
)
def test_single_table_jobs_match_reference_sql_after_restarts(
    awkward_export, database, inbox, job_class, table, appends, sql
):
    job = run_with_restarts(
        lambda db: job_class(db, inbox.stream(table)),
        database,
        inbox,
        split_into_three_batches(table),
        appends,
    )
    assert_same_rows(job.result(), run_duckdb_sql(sql, awkward_export))


def test_clean_feed_deduplicates_before_state_store_and_always_uses_rocksdb(
    spark, database, inbox
):
    inbox.deliver(
        "rating_feed",
        [(i, awkward.utc_datetime(i), 1, 1, 4.0, 9) for i in range(3_000)],
    )
    in_memory_conf = {
        STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    }
    with temporary_settings(spark, in_memory_conf):
        query = CleanFeed(database, inbox.stream("rating_feed")).start()
        query.awaitTermination()
        assert (
            spark.conf.get(STATE_STORE_PROVIDER_KEY)
            == in_memory_conf[STATE_STORE_PROVIDER_KEY]
        )
    (state,) = query.recentProgress[0].stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        1,
        0,
    )
    assert "rocksdbPutCount" in state.customMetrics


def test_every_line_is_loaded_or_quarantined_exactly_once(
    awkward_export, database, inbox
):
    lines = inbox.stream("rating_lines")
    job = run_with_restarts(
        lambda db: RatingFileIngest(db, lines),
        database,
        inbox,
        split_into_three_batches("rating_lines"),
        3,
    )
    assert_same_rows(
        job.result(),
        run_duckdb_sql(streams.STREAM_INGEST_RATING_LINES_SQL, awkward_export),
    )
    stored = job.loaded.read().unionByName(
        job.quarantine.read(), allowMissingColumns=True
    )
    assert_same_rows(
        stored.drop("file_name"),
        run_duckdb_sql(files.SCAN_RATINGS_FILE_SQL, awkward_export),
    )


def test_daily_aggregates_and_late_rows_match_reference_sql(
    awkward_export, database, inbox
):
    feed = inbox.stream("rating_feed")
    job = run_with_restarts(
        lambda db: DailyMovieRatings(db, feed),
        database,
        inbox,
        split_into_three_batches("rating_feed"),
        3,
    )
    expected = run_duckdb_sql(streams.STREAM_DAILY_MOVIE_RATINGS_SQL, awkward_export)
    assert_same_rows(job.result(), expected)
    assert (
        job.late.read().count()
        == job.late.read().distinct().count()
        == sum(expected["late_rows"].to_pylist())
    )


def test_late_ratings_update_earlier_weekly_rankings(
    spark, awkward_export, database, inbox
):
    movies = Inputs(spark, awkward_export).clean_movies()
    for index, batch in enumerate(split_into_three_batches("rating_feed")):
        inbox.deliver("rating_feed", batch["rating_feed"])
        CleanFeed(database, inbox.stream("rating_feed")).catch_up()
        if index:
            with stopping_within_append(index):
                TrendingTitles(database, movies).catch_up()
        database = reopen_database(database)
        rankings = TrendingTitles(database, movies).catch_up()
    assert_same_rows(
        rankings, run_duckdb_sql(streams.STREAM_TRENDING_TITLES_SQL, awkward_export)
    )


@pytest.mark.parametrize("first", ["rating_feed", "lookup_requests"])
def test_conversion_join_is_independent_of_arrival_order(
    awkward_export, database, inbox, first
):
    (second,) = {"rating_feed", "lookup_requests"} - {first}
    first_rows = awkward.TABLES[first]
    second_rows = awkward.TABLES[second]
    input_batches = [
        {first: first_rows[::2]},
        {first: first_rows[1::2], second: second_rows[::2]},
        {second: second_rows[1::2]},
    ]
    requests = inbox.stream("lookup_requests")
    feed = inbox.stream("rating_feed")
    job = run_with_restarts(
        lambda db: LookupConversions(db, requests, feed),
        database,
        inbox,
        input_batches,
        3,
    )
    assert_same_rows(
        job.result(),
        run_duckdb_sql(streams.STREAM_LOOKUP_CONVERSIONS_SQL, awkward_export),
    )


def test_new_text_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    command = [
        "stream",
        "rating_file_ingest",
        str(landing_dir),
        "--location",
        str(tmp_path / "db"),
        "--database",
        "live",
    ]
    # Synthetic test data with one corrupt line.
    for name, text in {
        "a.dat": "1::2::3::10\r\n\n1::2::3::10\n",
        "b.dat": "1::2::four::10\n",
    }.items():
        (landing_dir / name).write_text(text)
        main(command)
    file_stats = spark.table("live.rating_file_tallies")
    assert collect_sorted_rows(file_stats) == [
        ("a.dat", 2, 0, 6.0, 10, 10),
        ("b.dat", 0, 1, None, None, None),
    ]


def test_late_rating_converts_without_scanning_unrelated_day_partitions(
    database, inbox
):
    day_seconds, (user, movie) = (
        86_400,
        database.read(tables.GOLD).dropna().select("user_id", "movie_1").first(),
    )
    job = LookupConversions(
        database, inbox.stream("lookup_requests"), inbox.stream("rating_feed")
    )
    inbox.deliver(
        "lookup_requests",
        [(day, datetime(1970, 1, 1 + day), user, 1) for day in (1, 20)],
    )
    inbox.deliver(
        "rating_feed",
        [(0, awkward.utc_datetime(9), user, movie, 3.0, 20 * day_seconds + 5)],
    )
    job.catch_up()
    for table in ("shown_movies", "received_ratings"):
        corrupt_files(*get_table_folder(database, table).glob("day=20/*.parquet"))
    inbox.deliver(
        "rating_feed", [(1, awkward.utc_datetime(9), user, movie, 4.0, day_seconds + 5)]
    )
    assert collect_sorted_rows(job.catch_up().select("request_id", "rating")) == [
        (1, 4.0),
        (20, 3.0),
    ]
