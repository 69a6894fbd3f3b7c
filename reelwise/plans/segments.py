"""Queries that segment users by rating count and average rating."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.models.clustering import kmeans_segments
from reelwise.operators import segments
from reelwise.operators.sketches import estimate_feature_percentiles
from reelwise.plans.inputs import Inputs
from reelwise.plans.shared_sql import SHARED_CTES, user_segments_sql


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count, average rating and rule-based segment."""
    return segments.segment_users(_user_features(spark, data_dir))


SEGMENT_USERS_SQL = f"""{SHARED_CTES}
SELECT *, {list(segments.SEGMENT_NAMES)}[cluster + 1] AS cluster_name FROM ({user_segments_sql("typed")})
"""


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count and average feature values of each segment."""
    return segments.segment_summary(segment_users(spark, data_dir))


SEGMENT_SUMMARY_SQL = f"""
SELECT cluster, cluster_name, count(*) AS users_count, avg(avg_rating) AS cluster_avg_rating,
       avg(rating_count) AS cluster_avg_rating_count
FROM ({SEGMENT_USERS_SQL}) GROUP BY cluster, cluster_name
"""


def segment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies liked by the most users in each segment, for targeted recommendations."""
    return segments.segment_favourites(
        Inputs(spark, data_dir).typed_ratings(), segment_users(spark, data_dir)
    )


SEGMENT_RECOMMENDATIONS_SQL = f"""{SHARED_CTES},
segments AS (SELECT *, count(*) OVER (PARTITION BY cluster) AS members, count(*) OVER () AS everyone
             FROM ({user_segments_sql("typed")})),
counted AS (
    SELECT cluster, movie_id, members, everyone, count(DISTINCT user_id) AS fans
    FROM typed JOIN segments USING (user_id) WHERE rating >= 4 GROUP BY ALL
)
SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY fans DESC, movie_id)::INT AS rank, movie_id, fans,
       fans / members AS fan_share, fan_share / (sum(fans) OVER (PARTITION BY movie_id) / everyone) AS lift
FROM counted QUALIFY rank <= 10
"""


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of per-user rating count and average rating, to help choose thresholds."""
    return estimate_feature_percentiles(
        _user_features(spark, data_dir), ["rating_count", "avg_rating"]
    )


def kmeans_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into three segments with k-means."""
    return kmeans_segments(_user_features(spark, data_dir))


def _user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.user_features(Inputs(spark, data_dir).typed_ratings())
