"""Genre-based vectors and user recommendations for cold-start movies added since the last training run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import mean_vector
from reelwise.models.factors import FactorModel
from reelwise.operators.catalog import movie_genres
from reelwise.operators.exact_search import SearchSpec, find_exact_matches
from reelwise.operators.joins import join_lookup, semi_join
from reelwise.operators.scoring import SCORE_DECIMAL_PLACES
from reelwise.scratch import materialize


def vectors_from_genres(movies: DataFrame, model: FactorModel) -> DataFrame:
    """Estimate a vector for each movie in the cleaned catalog that is missing from the model.

    A genre's vector is the mean of its known movies, and a new movie's vector is the mean of its genres.
    If none of its genres has a known movie, it falls back to the mean of all known movies.
    The result is empty if the model has no movies.
    """
    genres = movie_genres(movies)
    mean_features = mean_vector("features", model.length).alias("features")
    genre_vectors = (
        genres.join(model.movies, "movie_id").groupBy("genre").agg(mean_features)
    )
    new_movies = (
        movies.select("movie_id").distinct().join(model.movies, "movie_id", "left_anti")
    )
    new_vectors = (
        join_lookup(genres.join(new_movies, "movie_id"), genre_vectors, "genre")
        .groupBy("movie_id")
        .agg(mean_features)
    )
    global_mean = model.movies.agg(F.when(F.count("*") > 0, mean_features)).scalar()
    return (
        new_movies.join(new_vectors, "movie_id", "left")
        .withColumn("features", F.coalesce("features", global_mean))
        .dropna()
    )


def recommend_users_for_new_movies(
    movies: DataFrame, model: FactorModel, interactions: DataFrame, n: int = 100
) -> DataFrame:
    """For each movie from `vectors_from_genres`, return the `n` highest-scoring users who have not rated it."""
    queries = materialize(
        vectors_from_genres(movies, model).toDF("query_id", "features")
    )
    rated_pairs = semi_join(
        interactions.select("movie_id", "user_id").toDF("query_id", "item_id"),
        queries,
        "query_id",
    )
    search = SearchSpec(
        queries,
        model.users.withColumnRenamed("user_id", "item_id"),
        rated_pairs,
        n,
        places=SCORE_DECIMAL_PLACES,
    )
    return find_exact_matches(search).toDF("movie_id", "rank", "user_id", "score")
