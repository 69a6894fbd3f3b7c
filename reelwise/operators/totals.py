"""Additive rating aggregates: counts and sums.

Unlike means, these can be rolled up. Reports therefore pre-aggregate the ratings, which benefits
from partial aggregation before the shuffle, and join the catalog to the much smaller result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `rating_count` and `rating_sum` per key."""
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("rating_count"), F.sum("rating").alias("rating_sum")
    )


def roll_up_totals(
    totals: DataFrame, *keys: Column | str, **extra_aggregates: Column
) -> DataFrame:
    """Roll up totals to a coarser grain, aliasing any extra aggregates by their keyword names."""
    aggregates = {
        "rating_count": F.sum("rating_count"),
        "rating_sum": F.sum("rating_sum"),
        **extra_aggregates,
    }
    return totals.groupBy(*keys).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )


def total_ratings() -> Column:
    """Return `rating_count` aliased as `total_ratings` for reports."""
    return F.col("rating_count").alias("total_ratings")


def avg_rating() -> Column:
    """Return the mean rating computed from the totals, or null if the count is zero."""
    return F.try_divide("rating_sum", "rating_count").alias("avg_rating")
