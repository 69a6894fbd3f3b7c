"""Conversions between the wide and long formats of recommendation lists.

The dashboard reads the *wide* format: one row per user with `movie_1, score_1, ...`. The
*long* format has one row per user and rank: (user_id, rank, movie_id, score).
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.schemas import LIST_LENGTH

_SLOT_COLUMN = re.compile(r"(movie|score)_[0-9]+")


def list_length(lists: DataFrame) -> int:
    """Return the number of ranks in a wide table."""
    return sum(1 for name in lists.columns if _SLOT_COLUMN.fullmatch(name)) // 2


def to_wide(recommendations: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """Pivot recommendations from long to wide format. Missing ranks are null."""
    slot_cols = [
        F.max(F.when(F.col("rank") == rank, F.col(source_col))).alias(
            f"{prefix}_{rank}"
        )
        for rank in range(1, length + 1)
        for source_col, prefix in (("movie_id", "movie"), ("score", "score"))
    ]
    return recommendations.groupBy("user_id").agg(*slot_cols)


def explode_slots(lists: DataFrame) -> DataFrame:
    """Explode a wide table into one row per rank, including empty ranks. Other columns are passed through."""
    slot_structs = [
        F.struct(
            F.lit(rank).alias("rank"),
            F.col(f"movie_{rank}").alias("movie_id"),
            F.col(f"score_{rank}").alias("score"),
        )
        for rank in range(1, list_length(lists) + 1)
    ]
    other_cols = [name for name in lists.columns if not _SLOT_COLUMN.fullmatch(name)]
    return lists.select(*other_cols, F.inline(F.array(*slot_structs)))


def to_long(lists: DataFrame) -> DataFrame:
    """Unpivot wide lists to long format, dropping empty ranks without renumbering the rest."""
    return explode_slots(lists).filter(F.col("movie_id").isNotNull())


def get_top_recommendations(lists: DataFrame) -> DataFrame:
    """Return each user's rank-1 `movie_id` and `match_score` from a wide table. Both may be null."""
    return lists.select(
        "user_id",
        F.col("movie_1").alias("movie_id"),
        F.col("score_1").alias("match_score"),
    )


def explode_slots_with_context(lists: DataFrame) -> DataFrame:
    """Apply `explode_slots`, adding `is_repeat` (the movie also appears at an earlier rank) and `previous_score`.

    Both are derived from the wide row itself, so no shuffle is needed.
    """
    ranks = range(1, list_length(lists) + 1)
    array_cols = {
        f"all_{prefix}s": F.array(*[f"{prefix}_{rank}" for rank in ranks])
        for prefix in ("movie", "score")
    }
    context_cols = {
        "is_repeat": F.array_position("all_movies", F.col("movie_id")) < F.col("rank"),
        "previous_score": F.get("all_scores", F.col("rank") - 2),
    }
    return (
        explode_slots(lists.withColumns(array_cols))
        .withColumns(context_cols)
        .drop(*array_cols)
    )


def to_long_deduplicated(lists: DataFrame) -> DataFrame:
    """Unpivot wide lists to long format, keeping only the best rank of each movie in a list."""
    deduplicated = explode_slots_with_context(lists).filter(
        F.col("movie_id").isNotNull() & ~F.col("is_repeat")
    )
    return deduplicated.drop("is_repeat", "previous_score")
