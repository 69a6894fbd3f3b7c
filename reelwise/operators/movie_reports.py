"""Movie and title reports built from the cleaned ratings and catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.dates import utc_date
from reelwise.functions.numbers import rounded_mean
from reelwise.operators.catalog import deduplicate_movies, movie_genres
from reelwise.operators.joins import flag_key_exists, join_lookup
from reelwise.operators.ordering import top, top_per_group
from reelwise.operators.totals import (
    roll_up_totals,
    avg_rating,
    rating_totals,
    total_ratings,
)

DAYS_PER_WEEK = 7


def most_rated_titles(
    ratings: DataFrame, movies: DataFrame, more_than: int = 100, n: int = 10
) -> DataFrame:
    """Return the `n` most rated titles whose rating count exceeds `more_than`, with their average rating.

    Movie IDs that share a title are aggregated together, and a rating counts once per catalog row of its movie.
    """
    movie_totals = join_lookup(
        movies.select("movie_id", "title"),
        rating_totals(ratings, "movie_id"),
        "movie_id",
    )
    title_stats = _filter_by_rating_count(
        roll_up_totals(movie_totals, "title"), "title", more_than
    )
    return top(title_stats, [F.desc("total_ratings"), "title"], n)


def top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, more_than: int = 100, n: int = 10
) -> DataFrame:
    """Return the `n` highest rated movies per genre, among those whose rating count exceeds `more_than`."""
    candidates = (
        _filter_by_rating_count(
            rating_totals(ratings, "movie_id"), "movie_id", more_than
        )
        .join(deduplicate_movies(movies), "movie_id")
        .join(movie_genres(movies), "movie_id")
        .select("genre", "movie_id", "title", "total_ratings", "avg_rating")
    )
    return top_per_group(
        candidates,
        ["genre"],
        [F.desc("avg_rating"), F.desc("total_ratings"), "movie_id"],
        n,
    )


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating statistics for every movie in the ratings, the catalog, or both."""
    user_counts = ratings.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("unique_users")
    )
    catalog = movies.select("movie_id", F.lit(True).alias("listed")).distinct()
    movie_stats = (
        _rating_statistics(ratings)
        .join(user_counts, "movie_id")
        .join(catalog, "movie_id", "full")
    )
    return movie_stats.fillna(
        {"listed": False, "total_ratings": 0, "unique_users": 0}
    ).select(
        "movie_id",
        "listed",
        "total_ratings",
        "unique_users",
        "avg_rating",
        "stddev_rating",
        "median_rating",
        "first_date",
        "last_date",
    )


def key_coverage(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each rated movie's rating count and mean, its count from registered users, and whether it is in the catalog."""
    movie_stats = (
        flag_key_exists(ratings, users, "user_id", "is_registered")
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("total_ratings"),
            F.avg("rating").alias("avg_rating"),
            F.count_if("is_registered").alias("registered_ratings"),
        )
    )
    return flag_key_exists(movie_stats, movies, "movie_id", "listed")


def with_window_starts(df: DataFrame) -> DataFrame:
    """Explode each row into one row per 7-day sliding window containing its `rating_date`, adding `window_start`."""
    window_starts = [
        F.date_sub("rating_date", days_back) for days_back in range(DAYS_PER_WEEK)
    ]
    return df.withColumn("window_start", F.explode(F.array(*window_starts)))


def trending_titles(
    window_totals: DataFrame, movies: DataFrame, n: int = 10
) -> DataFrame:
    """Return the `n` most rated titles per `window_start`, given rating totals by window and movie."""
    totals_with_titles = join_lookup(
        window_totals, deduplicate_movies(movies).drop("genres"), "movie_id"
    )
    title_stats = roll_up_totals(totals_with_titles, "window_start", "title").select(
        "window_start", "title", total_ratings(), avg_rating()
    )
    return top_per_group(
        title_stats, ["window_start"], [F.desc("total_ratings"), "title"], n
    )


def _filter_by_rating_count(totals: DataFrame, key: str, more_than: int) -> DataFrame:
    mean = rounded_mean(F.col("rating_sum"), F.col("rating_count"))
    return totals.filter(F.col("rating_count") > more_than).select(
        key, total_ratings(), mean.alias("avg_rating")
    )


def _rating_statistics(ratings: DataFrame) -> DataFrame:
    """Compute per-movie statistics from a rating histogram, so even the exact median sorts only a few rows."""
    histogram = ratings.groupBy("movie_id", "rating").agg(
        F.count("*").alias("votes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    rating = F.col("rating")
    votes = F.col("votes")
    total_votes = F.col("total")
    cumulative_votes = F.col("so_far")
    movie_window = Window.partitionBy("movie_id")
    histogram = histogram.withColumns(
        {
            "total": F.sum(votes).over(movie_window),
            "so_far": F.sum(votes).over(movie_window.orderBy(rating)),
            "mean": F.sum(votes * rating).over(movie_window)
            / F.sum(votes).over(movie_window),
        }
    )
    lower_median = F.min(F.when(2 * cumulative_votes >= total_votes, rating))
    upper_median = F.min(F.when(2 * cumulative_votes > total_votes, rating))
    variance = F.try_divide(
        F.sum(votes * F.pow(rating - F.col("mean"), 2)), F.sum(votes) - 1
    )
    return histogram.groupBy("movie_id").agg(
        F.sum(votes).alias("total_ratings"),
        F.max("mean").alias("avg_rating"),
        F.sqrt(variance).alias("stddev_rating"),
        ((lower_median + upper_median) / 2).alias("median_rating"),
        utc_date(F.min("first_ts")).alias("first_date"),
        utc_date(F.max("last_ts")).alias("last_date"),
    )
