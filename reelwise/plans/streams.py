"""Queries that run a streaming job over an export's logs until it has caught up, and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.plans.inputs import Inputs
from reelwise.plans.shared_sql import (
    TS_IN_RANGE,
    RATING_TYPES,
    SHARED_CTES,
    parse_records_sql,
    utc_date_sql,
)
from reelwise.storage.database import Database
from reelwise.streaming.feed import (
    CleanFeed,
    DailyMovieRatings,
    TrendingTitles,
    UserFeatures,
)
from reelwise.streaming.ingest import RatingFileIngest
from reelwise.streaming.lookups import LookupAnswers, LookupConversions
from reelwise.streaming.online_model import OnlineModel


def stream_ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded and quarantined row counts, the rating sum and the timestamp range for each rating file."""
    return RatingFileIngest(
        Database.scratch(spark), Inputs(spark, data_dir).stream("rating_lines")
    ).catch_up()


STREAM_INGEST_RATING_LINES_SQL = f"""
SELECT file_name, count(*) - count(corrupt_record) AS loaded_rows, count(corrupt_record) AS corrupt_rows,
       sum(rating) AS rating_sum, min(ts) AS min_ts, max(ts) AS max_ts
FROM ({parse_records_sql("rating_lines", "file_name", **RATING_TYPES)}) GROUP BY file_name
"""


def stream_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete ratings from the feed and deduplicate redelivered ones."""
    return CleanFeed(
        Database.scratch(spark), Inputs(spark, data_dir).stream("rating_feed")
    ).catch_up()


STREAM_CLEAN_RATINGS_SQL = (
    f"{SHARED_CTES} SELECT *, {utc_date_sql('ts')} AS rating_date FROM clean_feed"
)


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, average rating and latest rating timestamp from the feed."""
    return UserFeatures(
        Database.scratch(spark), Inputs(spark, data_dir).stream("rating_feed")
    ).catch_up()


STREAM_USER_FEATURES_SQL = f"""{SHARED_CTES}
SELECT user_id, count(*) AS rating_count, avg(rating) AS avg_rating, max(ts) AS last_ts FROM typed_feed GROUP BY user_id
"""


def stream_daily_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by movie and day, counting events that arrive over a day late separately."""
    return DailyMovieRatings(
        Database.scratch(spark), Inputs(spark, data_dir).stream("rating_feed")
    ).catch_up()


STREAM_DAILY_MOVIE_RATINGS_SQL = f"""{SHARED_CTES},
counted AS (
    SELECT DISTINCT user_id, movie_id, rating, ts,
           if(epoch_us(received_at) - ts::HUGEINT * 1000000 > 86400000000, feed_id, NULL) AS late_delivery
    FROM complete_feed WHERE {TS_IN_RANGE}
)
SELECT {utc_date_sql("ts")} AS rating_date, movie_id, count(*) FILTER (late_delivery IS NULL) AS total_ratings,
       avg(rating) FILTER (late_delivery IS NULL) AS avg_rating, count(late_delivery) AS late_rows
FROM counted GROUP BY 1, 2
"""


def stream_trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most rated titles in each seven-day sliding window of the feed."""
    inputs = Inputs(spark, data_dir)
    database = Database.scratch(spark)
    CleanFeed(database, inputs.stream("rating_feed")).catch_up()
    return TrendingTitles(database, inputs.clean_movies()).catch_up()


STREAM_TRENDING_TITLES_SQL = f"""{SHARED_CTES},
windows AS (SELECT *, {utc_date_sql("ts")} - unnest(range(7))::INT AS window_start FROM clean_feed WHERE {TS_IN_RANGE})
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, title)::INT AS rank, title,
       count(*) AS total_ratings, avg(rating) AS avg_rating
FROM windows JOIN entries USING (movie_id) GROUP BY window_start, title QUALIFY rank <= 10
"""


def stream_serve_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's top published recommendation for each lookup, or a status explaining why there is none."""
    inputs = Inputs(spark, data_dir)
    return LookupAnswers(inputs.database(), inputs.stream("lookup_requests")).catch_up()


STREAM_SERVE_LOOKUPS_SQL = f"""{SHARED_CTES}
SELECT request_id, r.user_id,
       CASE WHEN p.user_id IS NULL THEN 'unknown_user' WHEN title IS NULL THEN 'no_movie' ELSE 'served' END AS status,
       movie_id, title AS top_recommendation, genres, if(title IS NULL, NULL, score_1) AS match_score
FROM lookup_requests r LEFT JOIN published_recs p ON r.user_id = p.user_id LEFT JOIN entries ON movie_1 = movie_id
"""


def stream_lookup_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served movies that the user rated within a day of the lookup, with the first such rating."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.stream("lookup_requests")
    feed = inputs.stream("rating_feed")
    return LookupConversions(inputs.database(), requests, feed).catch_up()


STREAM_LOOKUP_CONVERSIONS_SQL = f"""{SHARED_CTES}
SELECT request_id, movie_id, user_id, rank, ts AS first_ts, rating
FROM lookup_requests JOIN slots USING (user_id) JOIN clean_feed USING (user_id, movie_id)
WHERE rank <= coalesce(top_n, 1) AND ts::HUGEINT - epoch(date_trunc('second', requested_at))::BIGINT BETWEEN 0 AND 86400
QUALIFY row_number() OVER (PARTITION BY request_id, movie_id ORDER BY rank, ts, rating DESC) = 1
"""


def stream_online_factor_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored model from the feed and return the republished top five for each user in the feed."""
    inputs = Inputs(spark, data_dir)
    return OnlineModel(
        inputs.trained_database(), inputs.stream("rating_feed")
    ).catch_up()
