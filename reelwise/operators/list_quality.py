"""Validation, repair and evaluation metrics for published recommendation lists in wide format."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.numbers import is_finite, sum_or_zero
from reelwise.operators.audiences import recommend_popular_unseen
from reelwise.operators.joins import (
    Lookup,
    flag_key_exists,
    join_lookup,
    semi_join,
    anti_join,
)
from reelwise.operators.lists import (
    to_long_deduplicated,
    to_long,
    list_length,
    explode_slots_with_context,
)
from reelwise.operators.ordering import top_per_group
from reelwise.schemas import LIKE_THRESHOLD, USER_MOVIE_KEY
from reelwise.scratch import materialize


def find_list_violations(
    lists: DataFrame, seen: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return one row per user, rank and violated rule. Valid lists produce no rows."""
    slots = flag_key_exists(
        explode_slots_with_context(lists), movies, "movie_id", "is_listed"
    )
    # The ratings table is much larger than the lists, so filter it to the recommended pairs first.
    rated_pairs = (
        semi_join(seen.select(USER_MOVIE_KEY), to_long(lists), USER_MOVIE_KEY)
        .distinct()
        .withColumn("is_rated", F.lit(True))
    )
    slots = join_lookup(slots, rated_pairs, USER_MOVIE_KEY, "left")

    score = F.col("score")
    previous_score = F.col("previous_score")
    rules = {
        "already_rated": F.col("is_rated"),
        "unknown_movie": ~F.col("is_listed"),
        "repeated_movie": F.col("is_repeat"),
        "bad_score": ~is_finite(score),
        "rising_score": is_finite(score)
        & is_finite(previous_score)
        & (score > previous_score),
    }
    violations = F.array_compact(
        F.array(
            *[F.when(condition, rule_name) for rule_name, condition in rules.items()]
        )
    )
    problems = F.when(
        F.col("movie_id").isNull(), F.array(F.lit("empty_slot"))
    ).otherwise(violations)
    return slots.select(
        "user_id", "rank", F.explode(problems).alias("problem"), "movie_id"
    )


def repair_lists(lists: DataFrame, seen: DataFrame, movies: DataFrame) -> DataFrame:
    """Drop seen, unknown and duplicate movies, backfill with popular ones, and return long format with a `source` column."""
    length = list_length(lists)
    catalog = Lookup(movies.select("movie_id").distinct())
    recommendations = catalog.join(
        to_long_deduplicated(lists), "movie_id", "left_semi"
    ).select(*USER_MOVIE_KEY, F.col("rank").alias("place"))
    valid_recommendations = materialize(
        anti_join(recommendations, seen, USER_MOVIE_KEY)
    )

    users_with_full_lists = (
        valid_recommendations.groupBy("user_id")
        .count()
        .filter(F.col("count") == length)
    )
    incomplete_lists = lists.join(users_with_full_lists, "user_id", "left_anti")
    fallbacks = recommend_popular_unseen(
        incomplete_lists, catalog.join(seen, "movie_id", "left_semi"), length
    )
    candidates = valid_recommendations.unionByName(
        fallbacks.select(*USER_MOVIE_KEY, (F.col("rank") + length).alias("place"))
    )
    ranked = top_per_group(
        candidates.groupBy(USER_MOVIE_KEY).agg(F.min("place").alias("place")),
        ["user_id"],
        ["place"],
        length,
    )
    return ranked.withColumn(
        "source", F.when(F.col("place") <= length, "published").otherwise("popular")
    ).drop("place")


def catalog_coverage(lists: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute catalog coverage and the Gini index of movie exposure at each cutoff `k`.

    Movies are grouped by exposure. There are fewer than sqrt(2 * total exposure) distinct
    exposure values, so the window partitions stay small for any catalog size.
    """
    length = list_length(lists)
    catalog = materialize(movies.select("movie_id").dropna().distinct())
    catalog_size = catalog.count()
    histogram = (
        to_long_deduplicated(lists)
        .groupBy("movie_id", "rank")
        .count()
        .join(catalog, "movie_id")
        .withColumn("k", F.explode(F.sequence("rank", F.lit(length))))
        .groupBy("k", "movie_id")
        .agg(F.sum("count").alias("exposure"))
        .groupBy("k", "exposure")
        .agg(F.count("*").alias("movies"))
    )
    movie_count = F.col("movies")
    exposure = F.col("exposure")
    count_above = (
        F.sum(movie_count).over(Window.partitionBy("k").orderBy(exposure.desc()))
        - movie_count
    )
    count_below = catalog_size - count_above - movie_count
    # The Gini index weights each exposure by the number of movies below it minus the number above it.
    histogram = histogram.withColumn("lead", (count_below - count_above).cast("double"))

    cutoffs = lists.sparkSession.range(1, length + 1).select(
        F.col("id").cast("int").alias("k")
    )
    total_exposure = sum_or_zero(movie_count * exposure)
    return (
        cutoffs.join(histogram, "k", "left")
        .groupBy("k")
        .agg(
            total_exposure.alias("total_exposure"),
            sum_or_zero(movie_count).alias("movies_reached"),
            F.try_divide(sum_or_zero(movie_count), F.lit(catalog_size)).alias(
                "coverage"
            ),
            F.try_divide(
                F.sum(F.col("lead") * movie_count * exposure),
                total_exposure * float(catalog_size),
            ).alias("gini"),
        )
    )


def novelty(lists: DataFrame, seen: DataFrame) -> DataFrame:
    """Compute the novelty of the recommended movies at each rank, to reveal popularity bias.

    `novelty_bits` is the mean of -log2(fraction of users who rated the movie), excluding unrated movies.
    """
    rater_counts = seen.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("raters")
    )
    self_information = F.log2(
        seen.agg(F.count_distinct("user_id")).scalar() / F.col("raters")
    )
    enriched = join_lookup(
        to_long(lists),
        rater_counts.withColumn("bits", self_information),
        "movie_id",
        "left",
    )
    return enriched.groupBy("rank").agg(
        F.count("*").alias("recommendations"),
        F.count_if(F.col("raters").isNull()).alias("never_rated"),
        F.avg(F.zeroifnull("raters")).alias("avg_raters"),
        F.avg("bits").alias("novelty_bits"),
    )


def release_churn(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Count users, and those whose top movie is unchanged, by old list size, new list size and overlap."""
    old_ranks, new_ranks = (
        to_long_deduplicated(lists).select(*USER_MOVIE_KEY, F.col("rank").alias(name))
        for name, lists in (("old_rank", old_lists), ("new_rank", new_lists))
    )
    user_churn = (
        old_ranks.join(new_ranks, USER_MOVIE_KEY, "full")
        .groupBy("user_id")
        .agg(
            F.count("old_rank").alias("old_movies"),
            F.count("new_rank").alias("new_movies"),
            F.count(F.col("old_rank") + F.col("new_rank")).alias("kept_movies"),
            F.count_if((F.col("old_rank") == 1) & (F.col("new_rank") == 1)).alias(
                "same_first"
            ),
        )
    )
    by_size = user_churn.groupBy("old_movies", "new_movies", "kept_movies")
    return by_size.agg(
        F.count("*").alias("users_count"), F.sum("same_first").alias("same_first")
    )


def find_new_likes(later_ratings: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs liked in `later_ratings` and absent from `seen`. Expects complete ratings."""
    return anti_join(
        later_ratings.filter(F.col("rating") >= LIKE_THRESHOLD)
        .select(USER_MOVIE_KEY)
        .distinct(),
        seen,
        USER_MOVIE_KEY,
    )


def ranking_quality(lists: DataFrame, relevant: DataFrame) -> DataFrame:
    """Compute mean precision, recall, hit rate and NDCG at each cutoff `k` against the distinct `relevant` pairs.

    Only users with a row in `lists` and at least one relevant movie are evaluated.
    """
    ranks = to_long_deduplicated(lists).select(*USER_MOVIE_KEY, "rank")
    user_hits = (
        relevant.join(ranks, USER_MOVIE_KEY, "left")
        .groupBy("user_id")
        .agg(F.count("*").alias("relevant"), *_hits_by_rank(list_length(lists)))
        .join(lists.select("user_id"), "user_id", "left_semi")
    )
    metrics = [_ranking_metrics_at_k(k) for k in range(1, list_length(lists) + 1)]
    return user_hits.agg(F.array(*metrics).alias("depths")).select(F.inline("depths"))


def _hits_by_rank(length: int) -> list[Column]:
    return [
        F.count_if(F.col("rank") == rank).alias(f"hit_{rank}")
        for rank in range(1, length + 1)
    ]


def _ranking_metrics_at_k(k: int) -> Column:
    discounts = {rank: 1 / math.log2(rank + 1) for rank in range(1, k + 1)}
    hits = sum(F.col(f"hit_{rank}") for rank in discounts)
    dcg = sum(F.col(f"hit_{rank}") * discount for rank, discount in discounts.items())
    ideal_dcg = F.element_at(
        F.lit(list(accumulate(discounts.values()))),
        F.least("relevant", F.lit(k)).cast("int"),
    )
    return F.struct(
        F.lit(k).alias("k"),
        F.count("*").alias("users_count"),
        F.avg(hits / k).alias("precision_at_k"),
        F.avg(hits / F.col("relevant")).alias("recall_at_k"),
        F.avg((hits > 0).cast("int")).alias("hit_rate"),
        F.avg(dcg / ideal_dcg).alias("ndcg"),
    )
