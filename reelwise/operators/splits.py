"""Training and test sets.

`randomSplit` gives other rows whenever the partitioning changes, and may lose or repeat rows when
a task runs again. Here a row's side follows from the data alone, so it is the same in every run.
Each function adds the column `split`, 'train' or 'test'.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.operators.joins import join_lookup
from reelwise.operators.ordering import top_per_group
from reelwise.schemas import USER_MOVIE_KEY, SEED

TRAIN_PERCENT = 80


def split_by_key(
    rows: DataFrame,
    keys: Sequence[str] = USER_MOVIE_KEY,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Keep all rows with the same keys on one side, so that a re-rating cannot leak into the test set.

    The side follows from the MD5 of 'seed:key:key', which any other tool can reproduce.
    """
    digest = F.md5(
        F.concat_ws(":", F.lit(str(seed)), *[F.col(key).cast("string") for key in keys])
    )
    return _with_split_label(
        rows, F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), train_percent
    )


def split_at_random(
    rows: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Draw the side of each of the distinct `rows` independently."""
    return _with_split_label(
        rows, F.xxhash64(F.lit(seed), *rows.columns), train_percent
    )


def split_last_movie(ratings: DataFrame) -> DataFrame:
    """Test on the movie that each user discovered last, which is what a recommender is asked to foresee.

    All ratings of that pair go to the test side. Users with a single movie only train.
    """
    discoveries = ratings.groupBy(USER_MOVIE_KEY).agg(F.min("ts").alias("first_ts"))
    last_two = top_per_group(
        discoveries, ["user_id"], [F.desc("first_ts"), "movie_id"], 2
    )
    last = last_two.groupBy("user_id").agg(
        F.min_by("movie_id", "rank").alias("movie_id"), F.count("*").alias("movies")
    )
    marked = join_lookup(ratings, last, USER_MOVIE_KEY, "left")
    return marked.select(
        *ratings.columns,
        F.when(F.col("movies") > 1, "test").otherwise("train").alias("split"),
    )


def get_train_test(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The training rows and the test rows of a split table."""
    is_training = F.col("split") == "train"
    return rows.filter(is_training).drop("split"), rows.filter(~is_training).drop(
        "split"
    )


def _with_split_label(rows: DataFrame, draw: Column, train_percent: int) -> DataFrame:
    if not 0 <= train_percent <= 100:
        raise ValueError(
            f"train_percent must lie between 0 and 100, not {train_percent}."
        )
    return rows.withColumn(
        "split", F.when(F.pmod(draw, 100) < train_percent, "train").otherwise("test")
    )
