"""Approximate aggregations using bounded-size sketches, for when exact results are not worth a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.dates import is_in_date_range, month_label, utc_date

# 2^14 HyperLogLog registers: 16 KB per sketch, with a standard error of 0.8%.
LOG_REGISTERS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def monthly_sketches(ratings: DataFrame) -> DataFrame:
    """Compute monthly row counts and mergeable HyperLogLog sketches of users and movies. Expects complete ratings."""
    month = month_label(utc_date(F.col("ts"))).alias("month")
    return (
        ratings.filter(is_in_date_range(F.col("ts")))
        .groupBy(month)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("user_id", LOG_REGISTERS).alias("users"),
            F.hll_sketch_agg("movie_id", LOG_REGISTERS).alias("movies"),
        )
    )


def estimate_period_cardinalities(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and movies per month, per year and overall ('all') by merging monthly sketches."""
    periods = F.array("month", F.substring("month", 1, 4), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
            F.hll_sketch_estimate(F.hll_union_agg("movies")).alias("approx_movies"),
        )
    )


def estimate_feature_percentiles(
    df: DataFrame, feature_cols: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of numeric columns, one row per feature and percentile. Values are not interpolated."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = df.agg(
        *[
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, PERCENTILE_ACCURACY
            ).alias(name)
            for name in feature_cols
        ]
    )
    percentile_values = F.arrays_zip(
        F.lit(list(percentiles)).alias("percentile"), "value"
    )
    return estimates.unpivot([], list(feature_cols), "feature", "value").select(
        "feature", F.inline(percentile_values)
    )
