"""Exploratory reporting queries over the movie catalog, ratings and users."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import reports
from reelwise.operators import (
    activity_reports,
    catalog,
    components,
    genre_reports,
    movie_reports,
    sessions,
)
from reelwise.operators.cleaning import with_rating_date
from reelwise.plans.inputs import Inputs
from reelwise.plans.shared_sql import TS_IN_RANGE, SHARED_CTES, utc_date_sql

_ROUNDED_MEAN = "sign(sum(rating)) * floor((200 * abs(sum(rating)) + count(*)) / (2 * count(*))) / 100"


def most_rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most rated titles with over 100 ratings, along with their average rating."""
    inputs = Inputs(spark, data_dir)
    return movie_reports.most_rated_titles(
        inputs.clean_ratings(), inputs.clean_movies()
    )


MOST_RATED_TITLES_SQL = f"""{SHARED_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, title)::INT AS rank, title, count(*) AS total_ratings,
       {_ROUNDED_MEAN} AS avg_rating
FROM clean_ratings JOIN clean_movies USING (movie_id) GROUP BY title HAVING count(*) > 100 QUALIFY rank <= 10
"""


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the cleaned catalog into one row per element of each movie's genre list."""
    return catalog.explode_genres(Inputs(spark, data_dir).clean_movies())


EXPLODE_GENRES_SQL = f"""{SHARED_CTES}
SELECT *, generate_subscripts(string_split(genres, '|'), 1)::INT AS position, unnest(string_split(genres, '|')) AS genre
FROM clean_movies
"""


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by movie count, most common first."""
    return catalog.genre_counts(Inputs(spark, data_dir).clean_movies())


GENRE_COUNTS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS rank, genre, count(*) AS movie_count
FROM ({EXPLODE_GENRES_SQL}) GROUP BY genre
"""


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's ten highest rated movies with over 100 ratings."""
    inputs = Inputs(spark, data_dir)
    return movie_reports.top_movies_per_genre(
        inputs.clean_ratings(), inputs.clean_movies()
    )


TOP_MOVIES_PER_GENRE_SQL = f"""{SHARED_CTES},
rated AS (
    SELECT movie_id, count(*) AS total_ratings, {_ROUNDED_MEAN} AS avg_rating
    FROM clean_ratings GROUP BY movie_id HAVING count(*) > 100
)
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, total_ratings DESC, movie_id)::INT AS rank,
       movie_id, title, total_ratings, avg_rating
FROM rated JOIN entries USING (movie_id) JOIN movie_genres USING (movie_id) QUALIFY rank <= 10
"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per movie, including unrated movies and those missing from the catalog."""
    inputs = Inputs(spark, data_dir)
    return movie_reports.movie_rating_stats(
        inputs.clean_ratings(), inputs.clean_movies()
    )


MOVIE_RATING_STATS_SQL = f"""{SHARED_CTES}
SELECT movie_id, count(title) > 0 AS listed, count(rating) AS total_ratings, count(DISTINCT user_id) AS unique_users,
       avg(rating) AS avg_rating, stddev_samp(rating) AS stddev_rating, median(rating) AS median_rating,
       {utc_date_sql("min(ts)")} AS first_date, {utc_date_sql("max(ts)")} AS last_date
FROM clean_ratings FULL JOIN entries USING (movie_id) GROUP BY movie_id
"""


def genre_decade_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by genre and release decade, with a subtotal for each genre."""
    inputs = Inputs(spark, data_dir)
    return genre_reports.genre_decade_ratings(
        inputs.clean_ratings(), inputs.clean_movies()
    )


GENRE_DECADE_RATINGS_SQL = rf"""{SHARED_CTES},
years AS (
    SELECT movie_id, min(try_cast(regexp_extract(title, '\((\d\d\d\d)\) *$', 1) AS INT)) AS year
    FROM clean_movies GROUP BY movie_id
),
decades AS (SELECT movie_id, unnest([coalesce((year // 10 * 10)::VARCHAR, 'unknown'), 'all']) AS decade FROM years)
SELECT genre, decade, count(*) AS total_ratings, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT movie_id) AS unique_movies, avg(rating) AS avg_rating
FROM clean_ratings JOIN movie_genres USING (movie_id) JOIN decades USING (movie_id) GROUP BY genre, decade
"""


def demographic_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each genre's ratings separately by gender, age band and occupation."""
    inputs = Inputs(spark, data_dir)
    return genre_reports.demographic_genre_ratings(
        inputs.clean_ratings(), inputs.clean_movies(), inputs.clean_users()
    )


DEMOGRAPHIC_GENRE_RATINGS_SQL = f"""{SHARED_CTES},
memberships AS (
    SELECT user_id, 'gender' AS attribute, gender AS value FROM clean_users
    UNION SELECT user_id, 'age_band', (floor(age / 10)::BIGINT * 10)::VARCHAR FROM clean_users
    UNION SELECT user_id, 'occupation', occupation::VARCHAR FROM clean_users
)
SELECT attribute, value, genre, count(*) AS total_ratings, count(DISTINCT user_id) AS unique_users,
       avg(rating) AS avg_rating
FROM clean_ratings JOIN memberships USING (user_id) JOIN movie_genres USING (movie_id) GROUP BY attribute, value, genre
"""


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, share and average rating per genre."""
    inputs = Inputs(spark, data_dir)
    return genre_reports.user_genre_profiles(
        inputs.clean_ratings(), inputs.clean_movies()
    )


USER_GENRE_PROFILES_SQL = f"""{SHARED_CTES}
SELECT user_id, genre, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre)::INT AS rank,
       count(*) AS total_ratings, avg(rating) AS avg_rating, count(*) / max(all_ratings) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS all_ratings FROM clean_ratings)
JOIN movie_genres USING (movie_id) GROUP BY user_id, genre
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of rating values in the cleaned ratings."""
    return activity_reports.rating_distribution(Inputs(spark, data_dir).clean_ratings())


RATING_DISTRIBUTION_SQL = f"""{SHARED_CTES}
SELECT rating, count(*) AS total_ratings, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT movie_id) AS unique_movies, count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER (ORDER BY rating) / sum(count(*)) OVER () AS cumulative_share
FROM clean_ratings GROUP BY rating
"""


def user_activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of users by rating count, including users with no ratings."""
    inputs = Inputs(spark, data_dir)
    return activity_reports.user_activity_distribution(
        inputs.clean_ratings(), inputs.clean_users()
    )


USER_ACTIVITY_DISTRIBUTION_SQL = f"""{SHARED_CTES},
people AS (
    SELECT user_id, count(rating) AS n, avg(rating) AS mean
    FROM clean_ratings FULL JOIN (SELECT DISTINCT user_id FROM clean_users) USING (user_id) GROUP BY user_id
)
SELECT if(n = 0, 0, 2 ** floor(log2(greatest(n, 1))))::BIGINT AS band, count(*) AS users_count,
       count(*) FILTER (user_id IN (SELECT user_id FROM clean_users)) AS registered_users,
       sum(n)::BIGINT AS total_ratings, sum(n) / nullif(sum(sum(n)) OVER (), 0) AS rating_share,
       avg(mean) AS avg_user_rating
FROM people GROUP BY band
"""


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rating volume, average rating and counts of active, new and retained users."""
    return activity_reports.monthly_rating_trend(
        with_rating_date(Inputs(spark, data_dir).clean_ratings())
    )


MONTHLY_RATING_TREND_SQL = f"""{SHARED_CTES},
dated AS (SELECT *, date_trunc('month', {utc_date_sql("ts")})::DATE AS month_start FROM clean_ratings WHERE {TS_IN_RANGE}),
active AS (SELECT DISTINCT user_id, month_start AS month FROM dated)
SELECT month_start, count(*) AS total_ratings, avg(rating) AS avg_rating, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (
           NOT EXISTS (FROM active WHERE user_id = d.user_id AND month < d.month_start)) AS new_users,
       count(DISTINCT user_id) FILTER (
           EXISTS (FROM active WHERE user_id = d.user_id AND month + INTERVAL 1 MONTH = d.month_start))
           AS retained_users,
       sum(count(*)) OVER (ORDER BY month_start)::BIGINT AS cumulative_ratings
FROM dated d GROUP BY month_start
"""


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings, starting a new session after a gap of over 30 minutes."""
    return sessions.sessionize_ratings(Inputs(spark, data_dir).complete_ratings())


RATING_SESSIONS_SQL = f"""{SHARED_CTES},
marked AS (
    SELECT *, coalesce(ts::HUGEINT - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800, true) AS opens
    FROM clean_ratings
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts)::INT AS session_no FROM marked)
SELECT user_id, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS total_ratings,
       count(DISTINCT movie_id) AS unique_movies, avg(rating) AS avg_rating
FROM numbered GROUP BY user_id, session_no
"""


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each user and movie with its connected component in the rating graph."""
    return components.rating_components(Inputs(spark, data_dir).rated_pairs())


def approx_rating_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and movies per month, per year and overall from stored monthly sketches."""
    return reports.estimate_distinct_counts(Inputs(spark, data_dir).database())
