"""Warm-start, fold-in and incremental updates for a stored implicit-feedback model, avoiding a full retrain.

All of them minimize sum((1 + |weight|) * (liked - score)^2) over all user-movie pairs, plus the
regularization parameter times the vectors' squared L2 norms.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numbers import sum_or_zero
from reelwise.functions.vectors import dot, to_list_array, to_matrix
from reelwise.models.als import IMPLICIT, AlsSettings
from reelwise.models.alternation import Objective, alternating, half_step
from reelwise.models.factors import FactorModel
from reelwise.models.least_squares import Solver, gram_matrix, implicit_cells
from reelwise.operators.joins import join_lookup, semi_join
from reelwise.operators.scoring import SCORE_DECIMAL_PLACES, top_n_unseen
from reelwise.schemas import LIST_LENGTH
from reelwise.scratch import materialize, materialize_as_parquet


@dataclass(frozen=True)
class Iteration:
    """The model after one full ALS iteration, with its fit loss and regularization penalty."""

    model: FactorModel
    fit_loss: float
    penalty: float


def resume_training(
    interactions: DataFrame,
    users: DataFrame,
    iterations: int,
    settings: AlsSettings = IMPLICIT,
) -> Iterator[Iteration]:
    """Warm-start ALS from the stored factors in `users`, yielding the result of each iteration.

    Training covers only users with both a vector and interactions, and the movies they rated.
    """
    if iterations < 1:
        return
    cells = materialize_as_parquet(
        implicit_cells(semi_join(interactions, users, "user_id"))
    )
    users = materialize(
        users.join(cells.select("user_id").distinct(), "user_id", "left_semi")
    )
    zero_model_loss = cells.agg(sum_or_zero("target")).first()[0]
    length, ridge = settings.factors, _ridge(settings)
    objective = Objective(ridge, 0.0, plus_gram=True, precision="double")
    movies = half_step(Solver(cells, "movie_id"), users, objective).drop("gain")
    penalty = settings.regularization * sum_or_zero(
        dot(F.col("features"), F.col("features"))
    )

    with alternating(cells, movies.count(), length) as strategy:
        for iteration in range(iterations):
            if iteration:
                movies = strategy.next_movies(movies, objective, users)
            users = strategy.best_users(movies, objective)

            # The user gains sum to the reduction in the objective, so computing the loss needs no pair scoring.
            gain, user_penalty = users.agg(sum_or_zero("gain"), penalty).first()
            movie_penalty = movies.agg(penalty).first()[0]
            model = FactorModel(users.drop("gain"), movies, length)
            yield Iteration(
                model,
                zero_model_loss - gain - user_penalty,
                user_penalty + movie_penalty,
            )


def recommend_to_new_users(
    interactions: DataFrame,
    model: FactorModel,
    n: int = LIST_LENGTH,
    settings: AlsSettings = IMPLICIT,
) -> DataFrame:
    """Recommend to users in `interactions` who are not in the model, folding them in with the movie factors fixed."""
    new_user_interactions = join_lookup(
        interactions, model.users.select("user_id"), "user_id", "left_anti"
    )
    cells = materialize(implicit_cells(new_user_interactions))
    return top_n_unseen(
        _fit_users(cells, model.movies, settings),
        model.movies,
        cells,
        n,
        SCORE_DECIMAL_PLACES,
    )


def update_model_incrementally(
    interactions: DataFrame,
    model: FactorModel,
    user_gram: np.ndarray,
    settings: AlsSettings = IMPLICIT,
) -> tuple[FactorModel, np.ndarray]:
    """Run one ALS iteration on a subset of users. `interactions` must contain their complete histories.

    These users are refitted first. Each movie they rated, including new ones, is then fitted to them
    while minimizing the change in its scores for all *other* users, as a proxy for the ratings that
    were not read. Those users are represented by `user_gram`, the Gram matrix of all users, so
    `model` need not contain them. Returns the updated vectors and the new Gram matrix.
    """
    cells = materialize(implicit_cells(interactions))
    users = _fit_users(cells, model.movies, settings)
    other_users_gram = user_gram - gram_matrix(
        semi_join(model.users, users, "user_id"), model.length
    )
    user_gram = other_users_gram + gram_matrix(users, model.length)

    prior_rhs = semi_join(model.movies, cells, "movie_id").withColumn(
        "features", _multiply_features(other_users_gram + _ridge(settings))
    )
    movies = Solver(cells, "movie_id").solve(
        users, user_gram + _ridge(settings), pulls=prior_rhs
    )
    return FactorModel(users, materialize(movies.drop("gain")), model.length), user_gram


def _fit_users(cells: DataFrame, movies: DataFrame, settings: AlsSettings) -> DataFrame:
    return materialize(
        Solver(cells, "user_id")
        .solve(movies, _ridge(settings), plus_gram=True)
        .drop("gain")
    )


def _ridge(settings: AlsSettings) -> np.ndarray:
    return settings.regularization * np.eye(settings.factors)


def _multiply_features(matrix: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def multiply(features: pa.Array) -> pa.Array:
        return to_list_array(to_matrix(features) @ matrix)

    return multiply("features")
