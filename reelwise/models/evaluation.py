"""Evaluation of factor models on held-out ratings."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numbers import rmse
from reelwise.models import als
from reelwise.models.als import EXPLICIT, IMPLICIT, AlsSettings
from reelwise.models.factors import FactorModel
from reelwise.operators.joins import semi_join
from reelwise.operators.splits import get_train_test
from reelwise.operators.spreading import repartition_by_size
from reelwise.schemas import LIST_LENGTH, USER_MOVIE_KEY
from reelwise.scratch import materialize_as_parquet

# An ALS fit leaves cores idle at the end of each stage, so running a few concurrently improves utilization.
CONCURRENT_FITS = 3


@dataclass(frozen=True)
class Trial:
    """Result of one hyperparameter trial of the explicit model, evaluated on test rows excluding cold starts."""

    settings: AlsSettings
    model: FactorModel
    scored_rows: int
    dropped_rows: int
    baseline_rmse: float | None
    rmse: float | None


def predict_train_and_test(
    split_ratings: DataFrame, settings: AlsSettings = EXPLICIT
) -> DataFrame:
    """Fit the explicit model on the training set and predict both splits, dropping cold-start rows."""
    split_ratings = materialize_as_parquet(split_ratings)
    training, _ = get_train_test(split_ratings)
    return als.fit_explicit(
        repartition_by_size(training, *USER_MOVIE_KEY), settings
    ).predict(split_ratings)


def run_trials(
    split_ratings: DataFrame, candidates: Sequence[AlsSettings]
) -> list[Trial]:
    """Evaluate each candidate against the global mean baseline on the same split. Return trials by ascending RMSE."""
    training, test = get_train_test(materialize_as_parquet(split_ratings))
    global_mean = training.agg(F.avg("rating")).first()[0]
    test_rows = test.count()
    by_pair = repartition_by_size(training, *USER_MOVIE_KEY)
    max_factors = max((settings.factors for settings in candidates), default=0)

    with als.explicit_trainer(by_pair, max_factors) as fit, ThreadPoolExecutor(
        CONCURRENT_FITS
    ) as pool:

        @inheritable_thread_target(split_ratings.sparkSession)
        def run_trial(settings: AlsSettings) -> Trial:
            model = fit(settings)
            scored_rows, *rmse_values = (
                model.predict(test)
                .agg(F.count("*"), rmse(F.lit(global_mean)), rmse())
                .first()
            )
            return Trial(
                settings, model, scored_rows, test_rows - scored_rows, *rmse_values
            )

        trials = list(pool.map(run_trial, candidates))
    return sorted(
        trials,
        key=lambda trial: (
            trial.rmse or 0.0,
            trial.settings.factors,
            trial.settings.regularization,
        ),
    )


def compute_holdout_hits(
    split_ratings: DataFrame, n: int = LIST_LENGTH, settings: AlsSettings = IMPLICIT
) -> DataFrame:
    """Fit an implicit model on the training set and return its recommendations, with `hit` flagging test set pairs.

    Only users present in both splits get recommendations.
    """
    training, test = get_train_test(materialize_as_parquet(split_ratings))
    interactions = materialize_as_parquet(
        als.training_matrix(repartition_by_size(training, *USER_MOVIE_KEY))
    )
    model = als.fit_implicit(interactions, settings)
    recommendations = replace(
        model, users=semi_join(model.users, test, "user_id")
    ).recommend(interactions, n)
    held_out = (
        repartition_by_size(test.select(USER_MOVIE_KEY), *USER_MOVIE_KEY)
        .distinct()
        .withColumn("hit", F.lit(True))
    )
    return (
        recommendations.join(held_out, USER_MOVIE_KEY, "left")
        .select(*recommendations.columns, "hit")
        .fillna({"hit": False})
    )
