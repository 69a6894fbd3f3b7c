"""Jobs that train, evaluate and save models."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.jobs import tables
from reelwise.jobs.ingest import read_raw
from reelwise.jobs.metrics import BASELINE_MODEL, store_metric
from reelwise.models import als, evaluation, updates
from reelwise.models.als import AlsSettings
from reelwise.models.baselines import evaluate_global_mean
from reelwise.models.factors import FactorModel
from reelwise.operators.assembly import create_metrics_table
from reelwise.operators.splits import split_by_key
from reelwise.schemas import LIST_LENGTH
from reelwise.scratch import materialize_as_parquet
from reelwise.storage.database import Database

BASELINE_EVALUATION = "baseline_evaluation"
IMPLICIT_MODEL = "implicit_als"
IMPLICIT_HOLDOUT = "implicit_als_holdout"
BEST_EXPLICIT_MODEL = "explicit_als_best"
CONTINUED_MODEL = "implicit_als_continued"
INVALID_TRAINING_RATINGS = "unlearnable_ratings"

TUNING_GRID = tuple(
    replace(als.EXPLICIT, factors=factors, regularization=regularization)
    for factors, regularization in product((5, 10), (0.01, 0.1, 0.3))
)


def save_model(
    database: Database, table: str, model: FactorModel, **metadata
) -> DataFrame:
    """Save a model's factors under their original ids, with optional JSON `metadata`, and return the saved table."""
    return database.write(
        table, model.to_table(), tag={"length": model.length, **metadata}
    )


def load_model(database: Database, table: str) -> FactorModel:
    """Load a model written by `save_model`, ready for scoring."""
    return FactorModel.from_table(database.read(table), database.tag(table)["length"])


def stored_settings(database: Database) -> AlsSettings:
    """Return the settings the saved implicit model was trained with, which updates should also use."""
    num_factors = load_model(database, IMPLICIT_MODEL).length
    return replace(
        als.IMPLICIT,
        **database.tag(IMPLICIT_MODEL).get("settings", {"factors": num_factors}),
    )


def evaluate_baseline(database: Database) -> DataFrame:
    """Evaluate the global-mean baseline on the raw ratings and save its RMSE for the dashboard."""
    metrics_df = database.build(
        BASELINE_EVALUATION,
        evaluate_global_mean,
        read_raw(database, tables.RAW_RATINGS),
    )
    store_metric(database, "rmse", {BASELINE_MODEL: metrics_df.first().rmse})
    return metrics_df


def train_implicit(
    database: Database, ratings: DataFrame, settings: AlsSettings = als.IMPLICIT
) -> tuple[FactorModel, DataFrame]:
    """Train the implicit model on all clean `ratings`, save it, and return it with its interaction matrix.

    Ratings that are invalid for training are written to a separate table.
    """
    database.write(INVALID_TRAINING_RATINGS, ratings.filter(~als.is_learnable()))
    interactions = materialize_as_parquet(als.training_matrix(ratings))
    model = als.fit_implicit(interactions, settings)
    save_model(database, IMPLICIT_MODEL, model, settings=asdict(settings))
    return model, interactions


def evaluate_implicit(
    database: Database,
    ratings: DataFrame,
    n: int = LIST_LENGTH,
    settings: AlsSettings = als.IMPLICIT,
) -> DataFrame:
    """Save and return the implicit model's recommendations for a holdout of clean `ratings`, and record precision@n."""
    hits = database.write(
        IMPLICIT_HOLDOUT,
        evaluation.compute_holdout_hits(split_by_key(ratings), n, settings),
    )
    precision = hits.agg(
        F.try_divide(F.count_if("hit"), n * F.count_if(F.col("rank") == 1))
    ).first()[0]
    store_metric(database, f"precision_at_{n}", {IMPLICIT_MODEL: precision})
    return hits


def tune_explicit(
    database: Database, ratings: DataFrame, grid: Sequence[AlsSettings] = TUNING_GRID
) -> DataFrame:
    """Run a grid search on one holdout of clean `ratings`, save each RMSE and the best model, and return the trials."""
    trials = evaluation.run_trials(split_by_key(ratings), grid)
    best = trials[0]
    save_model(
        database,
        BEST_EXPLICIT_MODEL,
        best.model,
        regularization=best.settings.regularization,
    )
    rmses = {
        f"explicit_als_{trial.settings.factors}_{trial.settings.regularization}": trial.rmse
        for trial in trials
    }
    store_metric(
        database,
        "rmse",
        {**rmses, f"{BASELINE_MODEL}_without_cold_starts": best.baseline_rmse},
    )

    rows = [
        (
            trial.settings.factors,
            trial.settings.regularization,
            trial.scored_rows,
            trial.dropped_rows,
            trial.baseline_rmse,
            trial.rmse,
            trial is best,
        )
        for trial in trials
    ]
    schema = (
        "factors int, regularization double, scored_rows bigint, dropped_rows bigint, "
        "baseline_rmse double, rmse double, best boolean"
    )
    return create_metrics_table(database.spark, schema, rows)


def resume_implicit_training(
    database: Database,
    ratings: DataFrame,
    user_factors: DataFrame,
    iterations: int = 5,
    settings: AlsSettings = als.IMPLICIT,
) -> DataFrame:
    """Resume training the implicit model from saved `user_factors` and return the loss and penalty per iteration.

    Each iteration's factors are checkpointed with the loss history, so a run restarted with the
    same run id resumes after its last completed iteration.
    """
    checkpoint = database.tag(CONTINUED_MODEL)
    history = []
    if (
        checkpoint
        and database.run_id is not None
        and checkpoint["run_id"] == database.run_id
    ):
        history = checkpoint["figures"]
        user_factors = load_model(database, CONTINUED_MODEL).users

    for step in updates.resume_training(
        als.training_matrix(ratings), user_factors, iterations - len(history), settings
    ):
        history.append([len(history) + 1, step.fit_loss, step.penalty])
        save_model(
            database,
            CONTINUED_MODEL,
            step.model,
            run_id=database.run_id,
            figures=history,
        )
    return create_metrics_table(
        database.spark, "iteration int, fit_loss double, penalty double", history
    )
