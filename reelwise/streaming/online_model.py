"""Incremental factor model updates from the rating feed between full training runs."""

import numpy as np
from pyspark.sql import DataFrame

from reelwise.jobs import gold, training
from reelwise.jobs.tables import CLEAN_RATINGS
from reelwise.models.als import is_learnable, training_matrix
from reelwise.models.factors import FactorModel
from reelwise.models.least_squares import gram_matrix
from reelwise.models.updates import update_model_incrementally
from reelwise.operators.assembly import create_metrics_table
from reelwise.operators.cleaning import drop_incomplete_rows
from reelwise.schemas import RATING_COLUMNS, TABLES
from reelwise.scratch import materialize
from reelwise.storage.batches import KeyedTable, LogTable
from reelwise.storage.database import Database
from reelwise.streaming.job import StreamJob

_GRAM_MATRIX_SCHEMA = "position int, entries array<double>"


class OnlineModel(StreamJob):
    """Updates user and movie factors on each micro-batch and republishes recommendations for the batch's users.

    The job initializes from the database's clean ratings and stored model, and reinitializes whenever
    a full training run stores a new model. A batch reads only its own users' ratings and factors,
    from tables partitioned by user, and writes only the changed rows. It always starts from the
    pre-batch factors, so replaying a batch is idempotent.
    """

    name = "online_model"

    def __init__(self, database: Database, feed: DataFrame):
        super().__init__(database, drop_incomplete_rows(feed.select(RATING_COLUMNS)))
        self.ratings = KeyedTable(
            database, "online_ratings", TABLES["ratings"], RATING_COLUMNS
        )
        self.quarantine = LogTable(
            database, "unlearnable_feed_ratings", TABLES["ratings"]
        )
        self.users = KeyedTable(
            database, "online_user_factors", TABLES["user_factors"], ["user_id"]
        )
        self.movies = KeyedTable(
            database, "online_movie_factors", TABLES["movie_factors"], ["movie_id"]
        )
        self._gram = KeyedTable(
            database, "online_user_gram", _GRAM_MATRIX_SCHEMA, ["position"]
        )

    def user_gram(self, before_batch_id: int | None = None) -> np.ndarray:
        """Return the Gram matrix (sum of x x^T) of all user vectors, optionally as it was before a given batch."""
        return np.array(
            [
                entries
                for _, entries in sorted(self._gram.read(before_batch_id).collect())
            ]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        settings = training.stored_settings(self.database)
        self._follow_training()
        new_ratings = materialize(batch.distinct())
        self.ratings.upsert(batch_id, new_ratings)
        self.quarantine.append(batch_id, new_ratings.filter(~is_learnable()))

        active_users = new_ratings.select("user_id")
        interactions = materialize(
            training_matrix(self.ratings.read(matching=active_users))
        )
        users = materialize(self.users.read(batch_id, matching=active_users))
        movies = materialize(self.movies.read(batch_id))
        previous_model = FactorModel(users, movies, settings.factors)
        updated_factors, gram = update_model_incrementally(
            interactions, previous_model, self.user_gram(batch_id), settings
        )

        self.users.upsert(batch_id, updated_factors.users)
        self.movies.upsert(batch_id, updated_factors.movies)
        self._gram.upsert(batch_id, self._as_rows(gram))
        current_model = FactorModel(
            updated_factors.users, materialize(self.movies.read()), settings.factors
        )
        gold.amend(self.database, batch_id, current_model, interactions)

    def result(self) -> DataFrame:
        return gold.amendments(self.database).read()

    def _follow_training(self) -> None:
        """Reinitialize the online state if the stored model release has changed.

        The Gram matrix is written last, so an interrupted initialization is retried.
        """
        release = self.database.release(training.IMPLICIT_MODEL)
        if self._gram.origin != release:
            model = training.load_model(self.database, training.IMPLICIT_MODEL)
            history = self.database.read(CLEAN_RATINGS).select(RATING_COLUMNS)
            self.ratings.replace(history.unionByName(self.ratings.read()).distinct())
            self.users.replace(model.users)
            self.movies.replace(model.movies)
            self._gram.replace(
                self._as_rows(gram_matrix(model.users, model.length)), origin=release
            )

    def _as_rows(self, gram: np.ndarray) -> DataFrame:
        return create_metrics_table(
            self.database.spark, _GRAM_MATRIX_SCHEMA, enumerate(gram.tolist())
        ).coalesce(1)
