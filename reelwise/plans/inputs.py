"""Query inputs derived from an export's tables."""

from pyspark.sql import DataFrame

from reelwise import schemas
from reelwise.jobs.ingest import register_raw_tables
from reelwise.jobs.tables import CLEAN_RATINGS, GOLD
from reelwise.jobs.training import IMPLICIT_MODEL, save_model
from reelwise.models.factors import FactorModel
from reelwise.operators import cleaning
from reelwise.operators.scoring import filter_valid_vectors
from reelwise.sources.export import Export
from reelwise.storage.database import Database


class Inputs(Export):
    """An export with methods that clean its tables on read."""

    def complete_ratings(self) -> DataFrame:
        """Return the ratings with no null or NaN values, keeping duplicates."""
        return cleaning.drop_incomplete_rows(self.read("ratings"))

    def clean_ratings(self) -> DataFrame:
        """Return the deduplicated, complete ratings."""
        return cleaning.clean_rows(self.read("ratings"))

    def typed_ratings(self) -> DataFrame:
        """Return the ratings that have a user id, movie id and rating value, keeping duplicates."""
        return cleaning.typed_ratings(self.read("ratings"))

    def rated_pairs(self) -> DataFrame:
        """Return the user-movie pairs of the complete ratings, keeping duplicates."""
        return cleaning.rated_pairs(self.read("ratings"))

    def clean_movies(self) -> DataFrame:
        """Return the deduplicated, complete catalog rows with genres parsed into an array."""
        return cleaning.clean_movies(self.read("movies"))

    def clean_users(self) -> DataFrame:
        """Return the deduplicated, complete user rows."""
        return cleaning.clean_rows(self.read("users"))

    def stored_model(self) -> FactorModel:
        """Load a model from the valid vectors in the exported factor tables."""
        user_factors, movie_factors = (
            filter_valid_vectors(self.read(table))
            for table in ("user_factors", "movie_factors")
        )
        return FactorModel(user_factors, movie_factors, schemas.VECTOR_LENGTH)

    def database(self) -> Database:
        """Create a database whose raw and gold tables reference the export's files without copying them."""
        database = Database.scratch(self.spark)
        register_raw_tables(self, database)
        database.link(
            GOLD, self.path("published_recs"), schemas.TABLES["published_recs"]
        )
        return database

    def trained_database(self) -> Database:
        """Create a database with the clean ratings, the exported factors as its model, and an empty gold table."""
        database = Database.scratch(self.spark)
        database.write(CLEAN_RATINGS, cleaning.clean_ratings(self.read("ratings")))
        save_model(database, IMPLICIT_MODEL, self.stored_model())
        database.create(GOLD, schemas.TABLES["published_recs"])
        return database
