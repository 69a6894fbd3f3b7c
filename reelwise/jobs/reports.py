"""Reports materialized as tables for the dashboard charts, and read-only database summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.functions.names import quoted
from reelwise.jobs import tables
from reelwise.jobs.ingest import read_raw
from reelwise.operators import segments, sketches
from reelwise.operators.assembly import create_metrics_table, union_with_label
from reelwise.operators.catalog import genre_counts
from reelwise.operators.cleaning import drop_incomplete_rows, typed_ratings
from reelwise.operators.movie_reports import key_coverage, most_rated_titles
from reelwise.storage.database import Database

MOST_RATED_TITLES = "most_rated_titles"
GENRE_COUNTS = "genre_counts"
SEGMENT_SUMMARY = "segment_summary"
MONTHLY_SKETCHES = "monthly_sketches"


def build_catalog_reports(database: Database) -> None:
    """Build the most-rated-titles and genre-count tables from the clean layer."""
    ratings = database.read(tables.CLEAN_RATINGS)
    movies = database.read(tables.CLEAN_MOVIES)
    database.build(MOST_RATED_TITLES, most_rated_titles, ratings, movies)
    database.build(GENRE_COUNTS, genre_counts, movies)


def build_segment_summary(database: Database) -> DataFrame:
    """Build the user segment summary table. Reads the raw layer because duplicate ratings are counted too."""
    ratings = typed_ratings(read_raw(database, tables.RAW_RATINGS))
    return database.build(SEGMENT_SUMMARY, _summarize_segments, ratings)


def compute_clean_layer_coverage(database: Database) -> DataFrame:
    """Compute join key coverage across the three clean tables for each rated movie."""
    return key_coverage(
        *map(
            database.read,
            (tables.CLEAN_RATINGS, tables.CLEAN_USERS, tables.CLEAN_MOVIES),
        )
    )


def estimate_distinct_counts(database: Database) -> DataFrame:
    """Write monthly user and movie sketches and use them to estimate monthly, yearly and overall distinct counts."""
    ratings = drop_incomplete_rows(read_raw(database, tables.RAW_RATINGS))
    return sketches.estimate_period_cardinalities(
        database.build(MONTHLY_SKETCHES, sketches.monthly_sketches, ratings)
    )


def build_table_inventory(
    database: Database, table_names: Sequence[str] | None = None
) -> DataFrame:
    """Report whether each table is currently `present`, with its `row_count` and `column_names` (default: all)."""
    rows = []
    for name in database.tables() if table_names is None else table_names:
        if database.exists(name):
            df = database.read(name)
            rows.append((name, True, df.count(), ",".join(df.columns)))
        else:
            rows.append((name, False, None, None))
    schema = "table_name string, present boolean, row_count bigint, column_names string"
    return create_metrics_table(database.spark, schema, rows)


def build_overview(database: Database) -> DataFrame:
    """Summarize the raw and clean layers as rows of `section`, `label`, `total` and `average`.

    The sections cover table row counts, null counts of raw columns, the most rated titles, genres
    and user segments. Only stored tables are read, and a missing table raises an error.
    """
    dfs = {
        name: database.read(name)
        for name in [*tables.RAW_TABLES.values(), *tables.CLEAN_TABLES.values()]
    }
    ratings = dfs[tables.CLEAN_RATINGS]
    movies = dfs[tables.CLEAN_MOVIES]
    row_counts = union_with_label(
        "table_name", {name: df.groupBy().count() for name, df in dfs.items()}
    )
    null_counts = union_with_label(
        "table_name",
        {name: _null_counts(dfs[name]) for name in tables.RAW_TABLES.values()},
    )
    summary = _summarize_segments(typed_ratings(read_raw(database, tables.RAW_RATINGS)))
    sections = {
        "rows": _format_section(row_counts, "table_name", "count"),
        "nulls": _format_section(
            null_counts, F.concat_ws(".", "table_name", "column_name"), "count"
        ),
        "titles": _format_section(
            most_rated_titles(ratings, movies), "title", "total_ratings", "avg_rating"
        ),
        "genres": _format_section(genre_counts(movies), "genre", "movie_count"),
        "segments": _format_section(
            summary, "cluster_name", "users_count", "cluster_avg_rating"
        ),
    }
    return union_with_label("section", sections)


def _null_counts(df: DataFrame) -> DataFrame:
    counts = df.agg(
        *[F.count_if(F.col(quoted(name)).isNull()).alias(name) for name in df.columns]
    )
    return counts.unpivot([], None, "column_name", "count")


def _format_section(
    df: DataFrame, label: Column | str, total: str, average: str | None = None
) -> DataFrame:
    return df.select(label, total, average or F.lit(None).cast("double")).toDF(
        "label", "total", "average"
    )


def _summarize_segments(ratings: DataFrame) -> DataFrame:
    return segments.segment_summary(
        segments.segment_users(segments.user_features(ratings))
    )
