"""Queries that monitor the ratings for data quality issues and anomalies that could bias the models."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import monitoring
from reelwise.operators.cleaning import clean_ratings
from reelwise.plans.inputs import Inputs
from reelwise.plans.shared_sql import SHARED_CTES


def feed_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, duplicate, incomplete, late and future-dated feed records per day."""
    inputs = Inputs(spark, data_dir)
    return monitoring.delivery_quality(
        inputs.read("rating_feed"), inputs.read("ratings")
    )


FEED_DELIVERY_QUALITY_SQL = f"""{SHARED_CTES},
firsts AS (
    SELECT arg_min(feed_id, received_at)
    FROM complete_feed ANTI JOIN clean_ratings USING (user_id, movie_id, rating, ts)
    GROUP BY user_id, movie_id, rating, ts
)
SELECT received_at::DATE AS received_on, count(*) AS deliveries,
       count(*) FILTER (feed_id NOT IN (SELECT feed_id FROM complete_feed)) AS incomplete,
       count(*) FILTER (delay > 86400000000) AS over_a_day_late, count(*) FILTER (delay < 0) AS from_the_future,
       count(*) FILTER (feed_id IN (FROM firsts)) AS new_ratings, deliveries - incomplete - new_ratings AS repeats
FROM (SELECT *, epoch_us(received_at) - ts::HUGEINT * 1000000 AS delay FROM rating_feed) GROUP BY 1
"""


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a movie's rating count in the feed far exceeds its expected count."""
    return monitoring.detect_rating_bursts(
        clean_ratings(Inputs(spark, data_dir).read("rating_feed"))
    )


RATING_BURSTS_SQL = f"""{SHARED_CTES},
cells AS (
    SELECT movie_id, ts // 3600 - (ts % 3600 < 0)::INT AS epoch_hour, count(*) AS total_ratings,
           avg(rating) AS avg_rating, sum(sum(rating)) OVER movie / sum(count(*)) OVER movie AS usual_rating,
           sum(count(*)) OVER movie / sum(count(*)) OVER () * sum(count(*)) OVER hour AS expected
    FROM clean_feed GROUP BY 1, 2 WINDOW movie AS (PARTITION BY movie_id), hour AS (PARTITION BY epoch_hour)
)
SELECT *, (total_ratings - expected) / sqrt(expected) AS surprise FROM cells WHERE total_ratings >= 8 AND surprise >= 6
"""


def suspicious_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect users with excessive re-ratings, constant ratings, or large deviations from the movie means."""
    return monitoring.detect_suspicious_raters(Inputs(spark, data_dir).clean_ratings())


SUSPICIOUS_RATERS_SQL = f"""{SHARED_CTES},
opinions AS (
    SELECT user_id, count(*) AS n, avg(rating) AS opinion, avg(avg(rating)) OVER (PARTITION BY movie_id) AS consensus
    FROM clean_ratings GROUP BY user_id, movie_id
)
SELECT user_id, sum(n)::BIGINT AS total_ratings, count(*) AS unique_movies,
       avg(abs(opinion - consensus)) AS mean_deviation,
       concat_ws(',', if(sum(n) > 2 * count(*), 'rates_over_and_over', NULL),
                 if(count(DISTINCT opinion) = 1, 'always_the_same_stars', NULL),
                 if(mean_deviation > 1.5, 'far_from_everyone', NULL)) AS reasons
FROM opinions GROUP BY user_id HAVING sum(n) >= 20 AND reasons <> ''
"""
