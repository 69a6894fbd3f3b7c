"""The sparse user-movie interaction matrix in coordinate (COO) format, with one row per entry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators.ordering import with_global_row_number
from reelwise.operators.totals import rating_totals
from reelwise.schemas import USER_MOVIE_KEY


def build_interaction_matrix(ratings: DataFrame) -> DataFrame:
    """Return one row per user-movie pair with its `weight` (sum of ratings) and `rating_count`."""
    return rating_totals(ratings, *USER_MOVIE_KEY).select(
        *USER_MOVIE_KEY, F.col("rating_sum").alias("weight"), "rating_count"
    )


def build_dense_index(df: DataFrame, id_col: str) -> DataFrame:
    """Assign each distinct `id` a contiguous 0-based `idx` in ascending order. Join the result to map in either direction."""
    ids = df.select(F.col(id_col).alias("id")).distinct()
    return with_global_row_number(ids, ["id"]).select(
        "id", (F.col("position") - 1).alias("idx")
    )
