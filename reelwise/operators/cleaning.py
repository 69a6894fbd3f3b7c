"""The two levels of data cleaning that all other operators build on.

*Clean* rows are complete and deduplicated; reports and models use them. *Typed* ratings only require a
user, a movie and a rating, and keep duplicates; segments and baselines use them. Neither level validates
values: re-ratings, conflicting ids and implausible numbers are left for `validation` to detect.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from reelwise.functions.dates import utc_date
from reelwise.functions.fields import parse_field
from reelwise.schemas import USER_MOVIE_KEY, RATING_COLUMNS, RATINGS

TYPED_COLUMNS = [*USER_MOVIE_KEY, "rating"]


def is_complete(df: DataFrame) -> Column:
    """Return a predicate for rows with no null or NaN. Unlike `dropna`, it is pushed down to the Parquet scan."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return reduce(
        and_,
        [F.col(name).isNotNull() for name in df.columns]
        + [~F.isnan(name) for name in float_columns],
    )


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows that contain a null or NaN."""
    return df.filter(is_complete(df))


def clean_rows(df: DataFrame) -> DataFrame:
    """Drop rows that contain a null or NaN, then deduplicate. Strings are compared exactly."""
    return drop_incomplete_rows(df).distinct()


def with_rating_date(ratings: DataFrame) -> DataFrame:
    """Add `rating_date`, the UTC date of `ts`."""
    return ratings.withColumn("rating_date", utc_date(F.col("ts")))


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Clean the ratings from a table or feed and add `rating_date`."""
    return with_rating_date(clean_rows(ratings.select(RATING_COLUMNS)))


def clean_movies(movies: DataFrame) -> DataFrame:
    """Clean the catalog and add `genres_list`, which is `genres` split on '|' with no further normalisation."""
    return clean_rows(movies).withColumn("genres_list", F.split("genres", r"\|"))


def typed_ratings(ratings: DataFrame, *extra_columns: str) -> DataFrame:
    """Select user, movie and rating from the rows that have all three, plus any `extra_columns`. Duplicates are kept."""
    return ratings.filter(is_complete(ratings.select(TYPED_COLUMNS))).select(
        *TYPED_COLUMNS, *extra_columns
    )


def parse_typed_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Parse typed ratings from string columns, trimming surrounding spaces and dropping unparseable rows."""
    parsed_columns = [
        parse_field(F.trim(name), RATINGS[name].dataType).alias(name)
        for name in TYPED_COLUMNS
    ]
    return typed_ratings(raw_ratings.select(parsed_columns))


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return (user_id, movie_id) for each complete row. Duplicates are kept to avoid a shuffle where they are harmless."""
    return drop_incomplete_rows(ratings.select(RATING_COLUMNS)).select(USER_MOVIE_KEY)
