"""Queries that score movies, rank them for each user and find nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import gold, tables
from reelwise.models import explanations, new_movies, updates
from reelwise.models.als import training_matrix
from reelwise.operators import audiences, cleaning, scoring
from reelwise.operators.serving import unserved_users
from reelwise.plans.inputs import Inputs
from reelwise.plans.shared_sql import SHARED_CTES
from reelwise.schemas import USER_MOVIE_KEY
from reelwise.storage.database import Database


def build_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the implicit model on all clean ratings, and publish each user's top five unseen movies."""
    database = Database.scratch(spark)
    database.write(
        tables.CLEAN_RATINGS,
        cleaning.clean_ratings(Inputs(spark, data_dir).read("ratings")),
    )
    return gold.build_recommendations(database)


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct user-movie pair in the feed with the stored model."""
    inputs = Inputs(spark, data_dir)
    model = inputs.stored_model()
    return scoring.score_pairs(
        cleaning.clean_rows(inputs.read("rating_feed").select(USER_MOVIE_KEY)),
        model.users,
        model.movies,
    )


SCORE_CANDIDATES_SQL = f"""{SHARED_CTES}
SELECT DISTINCT user_id, movie_id, list_inner_product(u.features, m.features) AS score
FROM rating_feed JOIN user_vectors u USING (user_id) JOIN movie_vectors m USING (movie_id)
"""


def top_n_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five unseen movies, scoring the full catalog with the stored model."""
    inputs = Inputs(spark, data_dir)
    model = inputs.stored_model()
    return scoring.top_n_unseen(model.users, model.movies, inputs.rated_pairs())


TOP_N_UNSEEN_SQL = f"""{SHARED_CTES},
scores AS (
    SELECT user_id, movie_id, list_inner_product(u.features, m.features) AS score FROM user_vectors u, movie_vectors m
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank, movie_id, score
FROM scores ANTI JOIN seen USING (user_id, movie_id) QUALIFY rank <= 5
"""


def approx_top_n_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top five unseen movies, probing only the best-matching parts of the index."""
    inputs = Inputs(spark, data_dir)
    model = inputs.stored_model()
    return scoring.approx_top_n_unseen(
        model.users, scoring.build_movie_index(model.movies), inputs.rated_pairs()
    )


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five movies to each user missing from the stored model by folding in their feed ratings."""
    inputs = Inputs(spark, data_dir)
    interactions = training_matrix(cleaning.clean_ratings(inputs.read("rating_feed")))
    return updates.recommend_to_new_users(interactions, inputs.stored_model())


def popular_fallback_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular unseen movies for each registered user without published recommendations."""
    inputs = Inputs(spark, data_dir)
    users = unserved_users(inputs.read("users"), inputs.read("published_recs"))
    return audiences.recommend_popular_unseen(users, inputs.rated_pairs())


POPULAR_FALLBACK_RECOMMENDATIONS_SQL = f"""{SHARED_CTES},
targets AS (
    SELECT user_id FROM users WHERE user_id IS NOT NULL
    EXCEPT SELECT user_id FROM published_recs WHERE movie_1 IS NOT NULL
),
options AS (SELECT * FROM targets, (SELECT movie_id, count(*) AS raters FROM seen GROUP BY movie_id))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY raters DESC, movie_id)::INT AS rank, movie_id, raters
FROM options ANTI JOIN seen USING (user_id, movie_id) QUALIFY rank <= 5
"""


def similar_movies_by_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's five nearest neighbours by cosine similarity of the stored factors."""
    return scoring.similar_movies(Inputs(spark, data_dir).stored_model().movies)


SIMILAR_MOVIES_BY_FACTORS_SQL = f"""{SHARED_CTES},
directed AS (SELECT *, sqrt(list_inner_product(features, features)) AS size FROM movie_vectors),
cosines AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id,
           list_inner_product(a.features, b.features) / (a.size * b.size) AS similarity
    FROM directed a JOIN directed b ON a.movie_id <> b.movie_id AND a.size * b.size > 0
)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id)::INT AS rank,
       similar_movie_id, similarity
FROM cosines QUALIFY rank <= 5
"""


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's five approximate nearest neighbours using the stored factors."""
    return scoring.approx_similar_users(Inputs(spark, data_dir).stored_model().users)


def similar_movies_by_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's five nearest neighbours by cosine similarity of their sets of raters."""
    return audiences.find_similar_movies(Inputs(spark, data_dir).rated_pairs())


SIMILAR_MOVIES_BY_RATINGS_SQL = f"""{SHARED_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS raters FROM seen),
shared AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS shared_users,
           sqrt(count(*) ** 2 / max(a.raters * b.raters)) AS similarity
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id)::INT AS rank,
       similar_movie_id, shared_users, similarity
FROM shared QUALIFY rank <= 5
"""


def neighbour_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen movies per user by item similarity, each with the liked movie that contributes most."""
    ratings = Inputs(spark, data_dir).complete_ratings()
    return audiences.recommend_from_neighbours(
        ratings, audiences.find_similar_movies(ratings)
    )


NEIGHBOUR_RECOMMENDATIONS_SQL = f"""{SHARED_CTES},
scores AS (
    SELECT user_id, similar_movie_id AS movie_id, sum(similarity) AS score,
           first(likes.movie_id ORDER BY similarity DESC, likes.movie_id) AS because_movie_id
    FROM (SELECT DISTINCT user_id, movie_id FROM clean_ratings WHERE rating >= 4) AS likes
    JOIN ({SIMILAR_MOVIES_BY_RATINGS_SQL}) USING (movie_id) GROUP BY 1, 2
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT AS rank,
       movie_id, score, because_movie_id
FROM scores ANTI JOIN seen USING (user_id, movie_id) QUALIFY rank <= 5
"""


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three liked movies that contribute most to each published recommendation's implicit ALS score."""
    inputs = Inputs(spark, data_dir)
    interactions = training_matrix(inputs.clean_ratings())
    return explanations.explain_lists(
        inputs.read("published_recs"), interactions, inputs.stored_model().movies
    )


def new_movie_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by genre affinity for each catalog movie missing from the stored model."""
    inputs = Inputs(spark, data_dir)
    return new_movies.recommend_users_for_new_movies(
        inputs.clean_movies(), inputs.stored_model(), inputs.rated_pairs()
    )


NEW_MOVIE_AUDIENCES_SQL = f"""{SHARED_CTES},
components AS (SELECT movie_id, unnest(range(50)) AS position, unnest(features) AS value FROM movie_vectors),
genre_means AS (
    SELECT genre, position, avg(value) AS value FROM components JOIN movie_genres USING (movie_id) GROUP BY ALL
),
own AS (SELECT movie_id, position, avg(value) AS value FROM movie_genres JOIN genre_means USING (genre) GROUP BY ALL),
overall AS (SELECT position, avg(value) AS usual FROM components GROUP BY position),
newcomers AS (
    SELECT movie_id, list(coalesce(value, usual) ORDER BY position) AS features
    FROM (SELECT DISTINCT movie_id FROM clean_movies ANTI JOIN movie_vectors USING (movie_id))
    CROSS JOIN overall LEFT JOIN own USING (movie_id, position) GROUP BY movie_id
),
scores AS (
    SELECT movie_id, user_id, list_inner_product(m.features, u.features) AS score FROM newcomers m, user_vectors u
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(score, 9) DESC, user_id)::INT AS rank,
       user_id, score
FROM scores ANTI JOIN seen USING (user_id, movie_id) QUALIFY rank <= 100
"""
