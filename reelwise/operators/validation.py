"""Value and key validation, which the cleaning step deliberately omits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators.cleaning import is_complete
from reelwise.operators.joins import flag_key_exists
from reelwise.schemas import (
    MAX_RATING,
    MIN_RATING,
    RATING_COLUMNS,
    RATINGS,
    require_schema,
)


def with_rejection_reason(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add a `reason` column with the first validation rule each rating fails, or null if it is valid.

    Raises `SchemaMismatchError` if the input does not match the ratings schema.
    """
    require_schema(ratings.schema, RATINGS)
    flagged = flag_key_exists(ratings, movies, "movie_id", "movie_known")
    flagged = flag_key_exists(
        flagged, users, "user_id", "user_known", skewed_like=ratings
    )
    reason = (
        F.when(~is_complete(ratings), "missing_value")
        .when(~F.col("rating").between(MIN_RATING, MAX_RATING), "bad_rating")
        .when(~F.col("user_known"), "unknown_user")
        .when(~F.col("movie_known"), "unknown_movie")
    )
    return flagged.select(*RATING_COLUMNS, reason.alias("reason"))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys, which would cause join fan-out, and the columns in which their rows differ."""
    versions = (
        df.filter(F.col(key).isNotNull())
        .groupBy(df.columns)
        .agg(F.count("*").alias("copies"))
    )
    conflicting_columns = [
        F.when(_has_conflicting_values(name), name)
        for name in df.columns
        if name != key
    ]
    key_stats = versions.groupBy(F.col(key).alias("id")).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("versions"),
        F.count_if(is_complete(df)).alias("clean_versions"),
        F.concat_ws(",", *conflicting_columns).alias("differing_columns"),
    )
    return key_stats.filter(F.col("row_count") > 1)


def _has_conflicting_values(column: str) -> Column:
    """Return an aggregate that is true if a group has multiple distinct values, or both nulls and non-nulls."""
    return (F.min(column) != F.max(column)) | F.count(column).between(
        1, F.count("*") - 1
    )
