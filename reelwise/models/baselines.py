"""Baseline rating predictors for benchmarking factor models. They operate on typed ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numbers import rmse
from reelwise.operators.cleaning import TYPED_COLUMNS, is_complete
from reelwise.operators.joins import Lookup, join_lookup
from reelwise.operators.segments import segment_users, user_features
from reelwise.operators.splits import get_train_test, split_by_key
from reelwise.operators.spreading import repartition_by_size
from reelwise.operators.totals import roll_up_totals, avg_rating, rating_totals
from reelwise.schemas import USER_MOVIE_KEY
from reelwise.scratch import materialize_as_parquet

# Cluster id for test users who have no training rows.
UNSEEN_USERS = -1


def predict_global_mean(training: DataFrame, test: DataFrame) -> DataFrame:
    """Add the mean training rating to the test rows as `prediction`."""
    return test.withColumn("prediction", training.agg(F.avg("rating")).scalar())


def evaluate_global_mean(raw_ratings: DataFrame) -> DataFrame:
    """Return one row with the raw, typed, training and test row counts, the mean training rating and its RMSE.

    The MSE of a constant prediction is the test variance plus its squared distance from the test
    mean, so all metrics come from a single scan without shuffling any input rows.
    """
    is_typed = is_complete(raw_ratings.select(TYPED_COLUMNS))
    ratings = split_by_key(raw_ratings).select(
        *[
            F.when(is_typed & (F.col("split") == split), F.col("rating")).alias(split)
            for split in ("train", "test")
        ]
    )
    return ratings.agg(
        F.count("*").alias("raw_rows"),
        (F.count("train") + F.count("test")).alias("typed_rows"),
        F.count("train").alias("train_rows"),
        F.count("test").alias("test_rows"),
        F.avg("train").alias("global_mean"),
        F.hypot(F.stddev_pop("test"), F.avg("test") - F.avg("train")).alias("rmse"),
    )


def compute_rmse_by_segment(training: DataFrame, test: DataFrame) -> DataFrame:
    """Compute the test RMSE of the global, user and movie mean baselines for each segment of training users."""
    users = segment_users(user_features(training)).select(
        "user_id", "cluster", F.col("avg_rating").alias("user_mean")
    )
    movie_totals = Lookup(rating_totals(training, "movie_id"))
    global_mean = _global_mean(movie_totals.rows)

    enriched_test = join_lookup(
        movie_totals.join(test, "movie_id", "left"), users, "user_id", "left"
    )
    return enriched_test.groupBy(
        F.coalesce("cluster", F.lit(UNSEEN_USERS)).alias("cluster")
    ).agg(
        F.count("*").alias("test_rows"),
        rmse(global_mean).alias("global_rmse"),
        rmse(F.coalesce("user_mean", global_mean)).alias("user_rmse"),
        rmse(F.coalesce(avg_rating(), global_mean)).alias("movie_rmse"),
    )


def predict_with_offsets(
    ratings: DataFrame, iterations: int = 5, damping: float = 10.0
) -> DataFrame:
    """Split ratings by user-movie pair and predict each test pair as the global mean plus movie and user offsets.

    The offsets (biases) are fitted alternately on the training pairs. `damping` is a pseudo-count of
    average ratings added to each id, which shrinks the offsets of ids with few ratings towards 0.
    """
    training, test = get_train_test(
        materialize_as_parquet(
            split_by_key(
                rating_totals(
                    repartition_by_size(ratings, *USER_MOVIE_KEY), *USER_MOVIE_KEY
                )
            )
        )
    )
    global_mean = _global_mean(training)

    def fit_offsets(pairs: DataFrame, key: str, other_offset: Column) -> Lookup:
        residual = F.col("rating_sum") - F.col("rating_count") * (
            global_mean + other_offset
        )
        offset = F.sum(residual) / (F.sum("rating_count") + damping)
        return Lookup(pairs.groupBy(key).agg(offset.alias(f"{key}_offset")))

    # Partition by user so that only the offsets are shuffled. Skew is bounded: a user has at most one pair per movie.
    by_user = (
        repartition_by_size(training, "user_id")
        .sortWithinPartitions("user_id")
        .persist()
    )
    try:
        movie_offsets = fit_offsets(by_user, "movie_id", F.lit(0.0))
        user_offsets = fit_offsets(
            movie_offsets.join(by_user, "movie_id"), "user_id", F.col("movie_id_offset")
        )
        for _ in range(iterations - 1):
            with_user_offsets = by_user.join(
                user_offsets.rows.hint("shuffle_hash"), "user_id"
            )
            movie_offsets = fit_offsets(
                with_user_offsets, "movie_id", F.col("user_id_offset")
            )
            user_offsets = fit_offsets(
                movie_offsets.join(by_user, "movie_id"),
                "user_id",
                F.col("movie_id_offset"),
            )
    finally:
        by_user.unpersist()

    prediction = (
        global_mean + F.zeroifnull("movie_id_offset") + F.zeroifnull("user_id_offset")
    )
    return user_offsets.join(
        movie_offsets.join(test, "movie_id", "left"), "user_id", "left"
    ).select(
        *USER_MOVIE_KEY,
        F.col("rating_count").alias("test_rows"),
        prediction.alias("prediction"),
    )


def _global_mean(totals: DataFrame) -> Column:
    return F.lit(roll_up_totals(totals).select(avg_rating()).first()[0]).cast("double")
