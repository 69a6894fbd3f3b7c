"""Rating predictions for cold-start users, who have no history and cannot be scored by a factor model.

A prediction is the global mean plus a movie offset and one offset per demographic attribute of
the user. Each offset is shrunk towards a prior: movies towards their genres' mean offset, and
genres and demographic groups towards 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators.catalog import movie_genres
from reelwise.operators.genre_reports import user_demographic_groups
from reelwise.operators.joins import Lookup, join_lookup
from reelwise.operators.totals import roll_up_totals, rating_totals
from reelwise.schemas import MAX_RATING, MIN_RATING, USER_MOVIE_KEY
from reelwise.scratch import materialize, materialize_as_parquet

# Pseudo-counts that shrink each kind of offset towards its prior.
GENRE_DAMPING = 100
MOVIE_DAMPING = 5
USER_DAMPING = 3
GROUP_DAMPING = 50


def predict_for_new_users(
    training: DataFrame, pairs: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add `prediction`, clipped to the rating range, to every row of `pairs`, using only its user and movie ids.

    `training` holds other users' cleaned ratings, `users` arbitrary user rows and `movies` the cleaned catalog.
    """
    # Average per user-movie pair so that accounts that repeatedly rate the same movies get no extra weight.
    pair_ratings = materialize_as_parquet(
        training.groupBy(USER_MOVIE_KEY).agg(F.avg("rating").alias("rating"))
    )
    global_mean = pair_ratings.agg(
        F.coalesce(F.avg("rating"), F.lit((MIN_RATING + MAX_RATING) / 2))
    ).first()[0]
    residuals = pair_ratings.withColumn("rating", F.col("rating") - global_mean)

    movie_offsets = Lookup(_movie_offsets(residuals, movie_genres(movies)))
    residuals = movie_offsets.join(residuals, "movie_id").withColumn(
        "rating", F.col("rating") - F.col("movie_offset")
    )
    user_offsets = _demographic_offsets(
        residuals, materialize(user_demographic_groups(users))
    )

    raw_prediction = (
        global_mean + F.zeroifnull("movie_offset") + F.zeroifnull("user_offset")
    )
    prediction = F.least(
        F.greatest(raw_prediction, F.lit(MIN_RATING)), F.lit(MAX_RATING)
    )
    with_offsets = join_lookup(
        movie_offsets.join(pairs, "movie_id", "left"), user_offsets, "user_id", "left"
    )
    return with_offsets.select(*pairs.columns, prediction.alias("prediction"))


def _movie_offsets(residuals: DataFrame, genres: DataFrame) -> DataFrame:
    totals = materialize(rating_totals(residuals, "movie_id"))
    genre_offsets = roll_up_totals(totals.join(genres, "movie_id"), "genre").select(
        "genre", _damped_mean(GENRE_DAMPING).alias("offset")
    )
    priors = (
        join_lookup(genres, genre_offsets, "genre")
        .groupBy("movie_id")
        .agg(F.avg("offset").alias("prior"))
    )
    offset = _damped_mean(MOVIE_DAMPING, F.zeroifnull("prior"))
    return totals.join(priors, "movie_id", "full").select(
        "movie_id", offset.alias("movie_offset")
    )


def _demographic_offsets(residuals: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum each user's group offsets, averaging over conflicting rows. Users are weighted equally within a group."""
    group_keys = ["attribute", "value"]
    user_biases = rating_totals(residuals, "user_id").select(
        "user_id", _damped_mean(USER_DAMPING).alias("rating")
    )
    group_totals = rating_totals(groups.join(user_biases, "user_id"), *group_keys)
    memberships = join_lookup(
        groups,
        group_totals.select(*group_keys, _damped_mean(GROUP_DAMPING).alias("offset")),
        group_keys,
    )
    attribute_offsets = memberships.groupBy("user_id", "attribute").agg(
        F.avg("offset").alias("offset")
    )
    return attribute_offsets.groupBy("user_id").agg(
        F.sum("offset").alias("user_offset")
    )


def _damped_mean(damping: float, prior: Column | float = 0.0) -> Column:
    return (F.zeroifnull("rating_sum") + prior * damping) / (
        F.zeroifnull("rating_count") + damping
    )
