"""Views of the cleaned movie catalog, which may still contain multiple rows per movie id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.numbers import floor_div
from reelwise.operators.ordering import with_global_row_number

_TITLE_YEAR_PATTERN = r"\(([0-9]{4})\) *\z"


def explode_genres(movies: DataFrame) -> DataFrame:
    """Explode each catalog row into one row per genre list element, keeping empty and duplicate elements."""
    exploded = movies.select(
        "movie_id",
        "title",
        "genres",
        F.posexplode("genres_list").alias("position", "genre"),
    )
    return exploded.withColumn("position", F.col("position") + 1)


def genre_counts(movies: DataFrame) -> DataFrame:
    """Count the occurrences of each genre in the catalog, most frequent first."""
    counts = (
        explode_genres(movies).groupBy("genre").agg(F.count("*").alias("movie_count"))
    )
    ranked = with_global_row_number(counts, [F.desc("movie_count"), "genre"])
    return ranked.select(
        F.col("position").cast("int").alias("rank"), "genre", "movie_count"
    ).orderBy("rank")


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return the distinct (movie_id, genre) pairs, excluding empty genres."""
    return (
        explode_genres(movies)
        .filter(F.col("genre") != "")
        .select("movie_id", "genre")
        .distinct()
    )


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Return one display row per movie, keeping the first when ordered by title, then genres."""
    deduplicated = movies.groupBy("movie_id").agg(
        F.min(F.struct("title", "genres")).alias("entry")
    )
    return deduplicated.select("movie_id", "entry.*")


def movie_decades(movies: DataFrame) -> DataFrame:
    """Derive each movie's release decade, e.g. '1990', from the earliest year suffix among its titles."""
    year = F.regexp_extract("title", _TITLE_YEAR_PATTERN, 1).try_cast("int")
    decade = (floor_div(F.min(year), 10) * 10).cast("string")
    return movies.groupBy("movie_id").agg(
        F.coalesce(decade, F.lit("unknown")).alias("decade")
    )
