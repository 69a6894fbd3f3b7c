"""A fitted factor model with one vector per user and per movie, keyed by their original ids."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators import scoring
from reelwise.operators.assembly import union_with_label
from reelwise.schemas import LIST_LENGTH


@dataclass(frozen=True)
class FactorModel:
    """Materialized factor tables `users` (user_id, features) and `movies` (movie_id, features) of rank `length`."""

    users: DataFrame
    movies: DataFrame
    length: int

    @classmethod
    def from_table(cls, vectors: DataFrame, length: int) -> "FactorModel":
        """Reconstruct a model from the output of `to_table`."""
        users, movies = (
            vectors.filter(F.col("kind") == kind).select(
                F.col("id").alias(f"{kind}_id"), "features"
            )
            for kind in ("user", "movie")
        )
        return cls(users, movies, length)

    def to_table(self) -> DataFrame:
        """Union the user and movie factors as (kind, id, features) so they can be saved in a single write."""
        users = self.users.select(F.col("user_id").alias("id"), "features")
        movies = self.movies.select(F.col("movie_id").alias("id"), "features")
        return union_with_label("kind", {"user": users, "movie": movies})

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `prediction` to `pairs`, dropping rows whose user or movie is not in the model."""
        return scoring.score_pairs(pairs, self.users, self.movies, "prediction")

    def recommend(self, interactions: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
        """Return each user's top `n` movies in long format, excluding pairs in the interaction matrix."""
        return scoring.top_n_unseen(self.users, self.movies, interactions, n, tidy=True)
