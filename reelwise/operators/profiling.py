"""Data profiling: table dimensions, missing values and value ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from reelwise.functions.names import quoted
from reelwise.functions.numbers import sum_or_zero
from reelwise.operators.ordering import top
from reelwise.schemas import USER_MOVIE_KEY, RATING_COLUMNS

# Use a prime so that timestamps aligned to whole minutes or days still spread across the buckets.
_TIME_BUCKETS = 1_009


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, null and NaN counts, and statistics of the remaining values.

    The table is scanned once. String columns get no numeric statistics, even if their values look numeric.
    """
    profiles = [
        _profile_column(field, position, len(df.columns))
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def get_latest_ratings(ratings: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` latest distinct ratings, independent of storage layout. Expects complete ratings.

    To avoid deduplicating the whole table, a first scan finds `n` distinct recent timestamps. The
    earliest is a lower bound for the result, so only rows at or after it are shuffled.
    """
    latest_per_bucket = ratings.groupBy(F.pmod("ts", _TIME_BUCKETS)).agg(
        F.max("ts").alias("ts")
    )
    recent_timestamps = [
        row.ts for row in latest_per_bucket.orderBy(F.desc("ts")).take(n)
    ]
    recent_ratings = (
        ratings.filter(F.col("ts") >= recent_timestamps[-1])
        if len(recent_timestamps) == n
        else ratings
    )
    return top(
        recent_ratings.select(RATING_COLUMNS).distinct(),
        [F.desc("ts"), "user_id", "movie_id", "rating"],
        n,
    )


def rating_cardinalities(ratings: DataFrame) -> DataFrame:
    """Return one row with the user, movie, rating and rated pair counts, and the interaction matrix density."""
    totals = (
        ratings.groupBy(USER_MOVIE_KEY)
        .count()
        .agg(
            F.count_distinct("user_id").alias("unique_users"),
            F.count_distinct("movie_id").alias("unique_movies"),
            sum_or_zero("count").alias("total_ratings"),
            F.count("*").alias("rated_pairs"),
        )
    )
    matrix_size = F.col("unique_users").cast("double") * F.col("unique_movies")
    return totals.withColumn("density", F.try_divide("rated_pairs", matrix_size))


def _profile_column(field: StructField, position: int, column_count: int) -> Column:
    value = F.col(quoted(field.name))
    is_nan = (
        F.isnan(value)
        if isinstance(field.dataType, DoubleType | FloatType)
        else F.lit(False)
    )
    numeric_value = (
        F.when(~is_nan, value)
        if isinstance(field.dataType, NumericType)
        else F.lit(None)
    ).cast("double")
    # String min/max has no fixed-size aggregation buffer and slows the whole scan, so skip it for other types.
    string_bounds = (
        (F.min(value), F.max(value))
        if isinstance(field.dataType, StringType)
        else (F.lit(None), F.lit(None))
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.lit(position).alias("position"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.count("*").alias("row_count"),
        F.lit(column_count).alias("column_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.count_if(is_nan).alias("nan_count"),
        (F.count(value) - F.count_if(is_nan)).alias("value_count"),
        F.avg(numeric_value).alias("mean"),
        F.stddev_samp(numeric_value).alias("stddev"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        string_bounds[0].cast("string").alias("min_text"),
        string_bounds[1].cast("string").alias("max_text"),
    )
