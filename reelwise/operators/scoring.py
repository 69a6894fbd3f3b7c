"""Scoring, recommendations and nearest neighbour search over latent factor vectors.

`users` (user_id, features) and `movies` (movie_id, features) are materialized tables with one row per
ID, filtered by `filter_valid_vectors`. `seen` holds (user_id, movie_id) and may contain duplicates.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.vectors import dot, is_nonzero_vector, is_valid_vector
from reelwise.operators.approximate_search import CellIndex
from reelwise.operators.exact_search import SearchSpec, find_exact_matches
from reelwise.operators.joins import Lookup
from reelwise.operators.ordering import top_per_group
from reelwise.schemas import LIST_LENGTH, USER_MOVIE_KEY, VECTOR_LENGTH
from reelwise.scratch import materialize

# Derived scores are compared at this precision so that floating-point error does not break ties.
SCORE_DECIMAL_PLACES = 9


def filter_valid_vectors(factors: DataFrame, length: int = VECTOR_LENGTH) -> DataFrame:
    """Return the rows whose `features` consist of exactly `length` finite numbers."""
    return factors.filter(is_valid_vector(F.col("features"), length))


def score_pairs(
    pairs: DataFrame, users: DataFrame, movies: DataFrame, output_col: str = "score"
) -> DataFrame:
    """Score each user-movie pair by dot product. Cold-start pairs, whose user or movie has no vector, are dropped."""
    # Join users first, while the rows are still narrow, because that join may shuffle.
    with_user_vectors = Lookup(
        users.withColumnRenamed("features", "user_vector"), stored=True
    ).join(pairs, "user_id")
    movie_vectors = Lookup(
        movies.withColumnRenamed("features", "movie_vector"), stored=True
    )
    with_vectors = movie_vectors.join(with_user_vectors, "movie_id", skewed_like=pairs)
    return with_vectors.select(
        *pairs.columns,
        dot(F.col("user_vector"), F.col("movie_vector")).alias(output_col)
    )


def top_n_unseen(
    users: DataFrame,
    movies: DataFrame,
    seen: DataFrame,
    n: int = LIST_LENGTH,
    places: int | None = None,
    tidy: bool = False,
) -> DataFrame:
    """Return each user's `n` highest scoring unseen movies. See `SearchSpec` for `places` and `tidy`."""
    return _as_recommendations(
        find_exact_matches(
            replace(
                _build_unseen_search(users, movies, seen, n), places=places, tidy=tidy
            )
        )
    )


def build_movie_index(movies: DataFrame) -> CellIndex:
    """Build the index for `approx_top_n_unseen`. It can be reused until the movie vectors change."""
    return CellIndex.build(
        movies.select(F.col("movie_id").alias("item_id"), "features")
    )


def approx_top_n_unseen(
    users: DataFrame,
    movie_index: CellIndex,
    seen: DataFrame,
    n: int = LIST_LENGTH,
    probes: int = 16,
) -> DataFrame:
    """Approximate `top_n_unseen` for very large catalogs by searching `probes` of the sqrt(movie count) cells per user."""
    spec = _build_unseen_search(
        users, movie_index.items.withColumnRenamed("item_id", "movie_id"), seen, n
    )
    return _as_recommendations(movie_index.matches(spec, probes))


def similar_movies(movies: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Return each movie's `n` nearest neighbours by cosine similarity, excluding self-matches and zero vectors."""
    matches = find_exact_matches(
        _build_neighbour_search(movies, "movie_id", n, SCORE_DECIMAL_PLACES)
    )
    return matches.toDF("movie_id", "rank", "similar_movie_id", "similarity")


def approx_similar_users(
    users: DataFrame, n: int = LIST_LENGTH, probes: int = 8
) -> DataFrame:
    """Return each user's `n` approximate nearest neighbours by cosine similarity, excluding self-matches and zero vectors.

    Searches `probes` of the sqrt(user count) cells per user. Poorly clustered vectors need more probes.
    """
    spec = _build_neighbour_search(users, "user_id", n)
    matches = CellIndex.build(spec.items).matches(spec, probes)
    return matches.toDF("user_id", "rank", "similar_user_id", "similarity")


def _build_unseen_search(
    users: DataFrame, movies: DataFrame, seen: DataFrame, n: int
) -> SearchSpec:
    return SearchSpec(
        queries=users.select(F.col("user_id").alias("query_id"), "features"),
        items=movies.select(F.col("movie_id").alias("item_id"), "features"),
        excluded=seen.select(USER_MOVIE_KEY).toDF("query_id", "item_id"),
        n=n,
    )


def _build_neighbour_search(
    factors: DataFrame, id_col: str, n: int, places: int | None = None
) -> SearchSpec:
    vectors = materialize(factors.filter(is_nonzero_vector(F.col("features"))))
    query_id = F.col(id_col).alias("query_id")
    item_id = F.col(id_col).alias("item_id")
    # Identical vectors tie, and ties go to the smaller ID, so only the first n + 1 duplicates of a vector
    # can be neighbours. Pruning the rest avoids an all-pairs comparison within a large group of duplicates.
    hashed = vectors.withColumn("hash", F.xxhash64("features"))
    candidates = top_per_group(hashed, ["hash", "features"], [id_col], n + 1)
    return SearchSpec(
        queries=vectors.select(query_id, "features"),
        items=materialize(candidates.select(item_id, "features")),
        excluded=vectors.select(query_id, item_id),
        n=n,
        cosine=True,
        places=places,
        tidy=True,
    )


def _as_recommendations(matches: DataFrame) -> DataFrame:
    return matches.toDF("user_id", "rank", "movie_id", "score")
