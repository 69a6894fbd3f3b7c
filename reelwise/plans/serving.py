"""Queries that serve, release and evaluate the published recommendations."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import gold, training
from reelwise.jobs.dashboard import Dashboard
from reelwise.jobs.tables import GOLD
from reelwise.operators import list_quality, serving
from reelwise.operators.assembly import union_with_label
from reelwise.operators.catalog import deduplicate_movies
from reelwise.operators.cleaning import drop_incomplete_rows
from reelwise.operators.lists import to_long, to_wide
from reelwise.plans import recommendations
from reelwise.plans.inputs import Inputs
from reelwise.plans.models import EVALUATE_BASELINE_SQL
from reelwise.plans.shared_sql import SHARED_CTES
from reelwise.scratch import new_scratch_folder
from reelwise.storage.database import Database


def available_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five users with published recommendations, to suggest when a lookup finds nothing."""
    return serving.available_users(Inputs(spark, data_dir).read("published_recs"))


AVAILABLE_USERS_SQL = """
SELECT row_number() OVER (ORDER BY user_id)::INT AS rank, user_id FROM published_recs QUALIFY rank <= 5
"""


def dashboard_lookup(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """Look up a user's top recommendation, falling back to a list of available users."""
    inputs = Inputs(spark, data_dir)
    return Dashboard(
        inputs.database(), backup_folder=inputs.path("published_recs")
    ).lookup(user_id)


DASHBOARD_LOOKUP_SQL = f"""
WITH pick AS (
    SELECT true AS found, user_id, title AS top_recommendation, genres, score_1 AS match_score
    FROM published_recs JOIN movies ON movie_1 = movie_id WHERE user_id = 1
)
SELECT * FROM pick
UNION ALL SELECT false, user_id, NULL, NULL, NULL FROM ({AVAILABLE_USERS_SQL}) WHERE NOT EXISTS (FROM pick)
"""


def serving_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's summary metrics: users served and the baseline RMSE stored by the evaluation job."""
    database = Inputs(spark, data_dir).database()
    training.evaluate_baseline(database)
    return Dashboard(database).summary()


SERVING_SUMMARY_SQL = f"""
SELECT (SELECT count(DISTINCT user_id) FROM published_recs) AS users_served, rmse FROM ({EVALUATE_BASELINE_SQL})
"""


def most_recommended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies most often recommended at rank 1."""
    inputs = Inputs(spark, data_dir)
    return serving.most_recommended(
        inputs.read("published_recs"), inputs.read("movies")
    )


MOST_RECOMMENDED_SQL = """
SELECT row_number() OVER (ORDER BY times_recommended DESC, movie_id, title NULLS LAST)::INT AS rank,
       movie_id, title, times_recommended
FROM (SELECT movie_1 AS movie_id, count(*) AS times_recommended FROM published_recs GROUP BY 1)
JOIN movies USING (movie_id) QUALIFY rank <= 10
"""


def serve_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-N recommendations for each logged lookup request, with titles and genres."""
    inputs = Inputs(spark, data_dir)
    movies = deduplicate_movies(inputs.clean_movies())
    return serving.answer_requests(
        inputs.read("lookup_requests"), inputs.read("published_recs"), movies
    )


SERVE_LOOKUP_REQUESTS_SQL = f"""{SHARED_CTES}
SELECT request_id, rank, user_id, movie_id, title, genres, score AS match_score
FROM lookup_requests JOIN slots USING (user_id) JOIN entries USING (movie_id) WHERE rank <= coalesce(top_n, 1)
"""


def load_gold_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a recovery: load recommendations from the gold table, drop it, then load them from the backup."""
    database = Database.scratch(spark)
    backup_folder = new_scratch_folder(spark, "gold-backup")
    gold.publish(database, Inputs(spark, data_dir).read("published_recs"))
    gold.back_up(database, backup_folder)
    from_table = gold.load(database, backup_folder)
    database.drop(GOLD)
    from_backup = gold.load(database, backup_folder)
    return union_with_label("source", dict([from_table, from_backup]))


LOAD_GOLD_WITH_FALLBACK_SQL = (
    "SELECT unnest(['table', 'folder']) AS source, * FROM published_recs"
)


def replace_gold_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the gold table's schema from wide to long format and return the result."""
    database = Database.scratch(spark)
    wide_recs = gold.publish(database, Inputs(spark, data_dir).read("published_recs"))
    return gold.publish(database, to_long(wide_recs))


REPLACE_GOLD_SCHEMA_SQL = (
    f"{SHARED_CTES} SELECT * FROM slots WHERE movie_id IS NOT NULL"
)


def validate_published_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality violations in the published recommendations.

    Checks for empty slots; already rated, unknown or duplicate movies; and invalid or out-of-order scores.
    """
    inputs = Inputs(spark, data_dir)
    return list_quality.find_list_violations(
        inputs.read("published_recs"), inputs.rated_pairs(), inputs.read("movies")
    )


VALIDATE_PUBLISHED_RECS_SQL = f"""{SHARED_CTES},
placed AS (
    SELECT *, lag(score) OVER (PARTITION BY user_id ORDER BY rank) AS previous,
           min(rank) OVER (PARTITION BY user_id, movie_id) AS first_rank
    FROM slots QUALIFY movie_id IS NOT NULL
)
SELECT user_id, rank, 'empty_slot' AS problem, movie_id FROM slots WHERE movie_id IS NULL
UNION ALL SELECT user_id, rank, 'already_rated', movie_id FROM placed SEMI JOIN seen USING (user_id, movie_id)
UNION ALL SELECT user_id, rank, 'unknown_movie', movie_id FROM placed ANTI JOIN movies USING (movie_id)
UNION ALL SELECT user_id, rank, 'repeated_movie', movie_id FROM placed WHERE first_rank < rank
UNION ALL SELECT user_id, rank, 'bad_score', movie_id FROM placed WHERE score IS NULL OR NOT isfinite(score)
UNION ALL SELECT user_id, rank, 'rising_score', movie_id FROM placed
          WHERE isfinite(score) AND isfinite(previous) AND score > previous
"""


def repair_published_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop already rated, unknown and duplicate movies from each list, then backfill to five with popular ones."""
    inputs = Inputs(spark, data_dir)
    return list_quality.repair_lists(
        inputs.read("published_recs"), inputs.rated_pairs(), inputs.read("movies")
    )


REPAIR_PUBLISHED_RECS_SQL = f"""{SHARED_CTES},
offers AS (
    SELECT user_id, movie_id, min(rank) AS published, max(raters) AS raters
    FROM slots FULL JOIN (
        SELECT user_id, movie_id, raters FROM published_recs, (SELECT movie_id, count(*) AS raters FROM seen GROUP BY 1)
    ) USING (user_id, movie_id)
    GROUP BY user_id, movie_id
)
SELECT user_id, movie_id, if(published IS NULL, 'popular', 'published') AS source,
       row_number() OVER (PARTITION BY user_id ORDER BY published NULLS LAST, raters DESC, movie_id)::INT AS rank
FROM offers SEMI JOIN movies USING (movie_id) ANTI JOIN seen USING (user_id, movie_id) QUALIFY rank <= 5
"""


def recommendation_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the popularity and novelty of the published recommendations at each rank."""
    inputs = Inputs(spark, data_dir)
    return list_quality.novelty(inputs.read("published_recs"), inputs.rated_pairs())


RECOMMENDATION_NOVELTY_SQL = f"""{SHARED_CTES}
SELECT rank, count(*) AS recommendations, count(*) - count(raters) AS never_rated,
       avg(coalesce(raters, 0)) AS avg_raters,
       avg(-log2(raters / (SELECT count(DISTINCT user_id) FROM seen))) AS novelty_bits
FROM slots LEFT JOIN (SELECT movie_id, count(*) AS raters FROM seen GROUP BY movie_id) USING (movie_id)
WHERE movie_id IS NOT NULL GROUP BY rank
"""


def gold_release_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the churn between the published recommendations and those from the stored model."""
    candidate_recs = to_wide(recommendations.top_n_unseen(spark, data_dir))
    return list_quality.release_churn(
        Inputs(spark, data_dir).read("published_recs"), candidate_recs
    )


GOLD_RELEASE_CHURN_SQL = f"""{SHARED_CTES},
before AS (
    SELECT user_id, list(DISTINCT movie_id) AS old, max(movie_id) FILTER (rank = 1) AS old_first
    FROM slots WHERE movie_id IS NOT NULL GROUP BY user_id
),
after AS (SELECT user_id, list(movie_id ORDER BY rank) AS new FROM ({recommendations.TOP_N_UNSEEN_SQL}) GROUP BY 1)
SELECT coalesce(len(old), 0) AS old_movies, coalesce(len(new), 0) AS new_movies,
       coalesce(len(list_intersect(old, new)), 0) AS kept_movies, count(*) AS users_count,
       count(*) FILTER (old_first = new[1]) AS same_first
FROM before FULL JOIN after USING (user_id) GROUP BY 1, 2, 3
"""


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the published lists' catalog coverage and Gini coefficient of exposure at each cutoff k."""
    inputs = Inputs(spark, data_dir)
    return list_quality.catalog_coverage(
        inputs.read("published_recs"), inputs.read("movies")
    )


RECOMMENDATION_COVERAGE_SQL = f"""{SHARED_CTES},
depths AS (SELECT unnest([1, 2, 3, 4, 5]) AS k),
exposures AS (
    SELECT k, c.movie_id, count(DISTINCT user_id) AS exposure,
           row_number() OVER (PARTITION BY k ORDER BY count(DISTINCT user_id)) AS i, count(*) OVER (PARTITION BY k) AS n
    FROM (SELECT DISTINCT k, movie_id FROM depths, movies WHERE movie_id IS NOT NULL) c
    LEFT JOIN slots s ON s.movie_id = c.movie_id AND rank <= k GROUP BY k, c.movie_id
)
SELECT k, coalesce(sum(exposure), 0)::BIGINT AS total_exposure, count(*) FILTER (exposure > 0) AS movies_reached,
       movies_reached / max(n) AS coverage, sum((2 * i - n - 1) * exposure) / nullif(max(n) * total_exposure, 0) AS gini
FROM depths LEFT JOIN exposures USING (k) GROUP BY k
"""


def published_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, hit rate and NDCG of the published lists against new movies users later liked."""
    inputs = Inputs(spark, data_dir)
    relevant = list_quality.find_new_likes(
        drop_incomplete_rows(inputs.read("rating_feed")), inputs.rated_pairs()
    )
    return list_quality.ranking_quality(inputs.read("published_recs"), relevant)


PUBLISHED_RANKING_QUALITY_SQL = f"""{SHARED_CTES},
depths AS (SELECT unnest([1, 2, 3, 4, 5]) AS k),
relevant AS (SELECT user_id, movie_id FROM clean_feed WHERE rating >= 4 EXCEPT SELECT * FROM seen),
hits AS (
    SELECT user_id, min(rank) AS rank FROM slots JOIN relevant USING (user_id, movie_id) GROUP BY user_id, movie_id
),
measured AS (
    SELECT k, n, (SELECT count(*) FROM hits WHERE user_id = r.user_id AND rank <= k) AS found,
           (SELECT coalesce(sum(1 / log2(rank + 1)), 0) FROM hits WHERE user_id = r.user_id AND rank <= k) AS gain
    FROM depths, (SELECT user_id, count(*) AS n FROM relevant SEMI JOIN published_recs USING (user_id) GROUP BY 1) r
)
SELECT k, count(n) AS users_count, avg(found / k) AS precision_at_k, avg(found / n) AS recall_at_k,
       avg((found > 0)::INT) AS hit_rate,
       avg(gain / list_sum([1 / log2(rank + 1) FOR rank IN generate_series(1, least(k, n))])) AS ndcg
FROM depths LEFT JOIN measured USING (k) GROUP BY k
"""
