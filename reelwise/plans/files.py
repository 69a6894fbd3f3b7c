"""Queries on the source files. An export archives these line by line, so they are restored first."""

from pyspark.sql import DataFrame, SparkSession

from reelwise import schemas
from reelwise.jobs import full_run, ingest
from reelwise.operators.assembly import union_with_label
from reelwise.plans.shared_sql import (
    MOVIE_TYPES,
    RATING_TYPES,
    USER_TYPES,
    split_lines_sql,
    parse_number_sql,
    parse_records_sql,
)
from reelwise.sources.delimited import LATIN_1, infer_field_types
from reelwise.sources.delivery import SOURCES, restore_source_files
from reelwise.sources.export import Export
from reelwise.storage.database import Database


def scan_ratings_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rating files into typed records, marking malformed lines as corrupt."""
    return restore_source_files(Export(spark, data_dir), ["ratings"]).scan("ratings")


SCAN_RATINGS_FILE_SQL = parse_records_sql("rating_lines", **RATING_TYPES)


def scan_movies_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ISO-8859-1 catalog file, preserving accents, quotes and colons in titles."""
    return restore_source_files(
        Export(spark, data_dir), ["movies"], catalog_encoding=LATIN_1
    ).scan("movies")


SCAN_MOVIES_FILE_SQL = parse_records_sql(
    r"(SELECT regexp_replace(line, '[^\x00-\xFF]', '?', 'g') AS line FROM movie_lines)",
    **MOVIE_TYPES,
)


def scan_users_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the user file, reading zip codes as strings to preserve leading zeros."""
    return restore_source_files(Export(spark, data_dir), ["users"]).scan("users")


SCAN_USERS_FILE_SQL = parse_records_sql("user_lines", **USER_TYPES)


def scan_movies_as_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first three fields of each catalog line as strings, so that no line is marked as corrupt."""
    return restore_source_files(Export(spark, data_dir), ["movies"]).scan_as_text(
        "movies"
    )


SCAN_MOVIES_AS_STRINGS_SQL = f"""
SELECT nullif(fields[1], '') AS movie_id, nullif(fields[2], '') AS title, nullif(fields[3], '') AS genres
FROM ({split_lines_sql("movie_lines")})
"""


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field types of each source file, and count the values that force type widening."""
    delivery = restore_source_files(Export(spark, data_dir))
    inferred_types = {
        source: infer_field_types(delivery.lines(source), len(schemas.TABLES[source]))
        for source in SOURCES
    }
    return union_with_label("source", inferred_types)


INFER_FILE_SCHEMAS_SQL = f"""
WITH lines AS (
    SELECT 'ratings' AS source, fields FROM ({split_lines_sql("rating_lines")}) WHERE len(fields) = 4
    UNION ALL SELECT 'movies', fields FROM ({split_lines_sql("movie_lines")}) WHERE len(fields) = 3
    UNION ALL SELECT 'users', fields FROM ({split_lines_sql("user_lines")}) WHERE len(fields) = 5
), positions AS (
    SELECT source, unnest(generate_series(1, n))::INT AS position
    FROM (VALUES ('ratings', 4), ('movies', 3), ('users', 5)) AS files(source, n)
), widths AS (
    SELECT source, position, fields[position] AS text,
           CASE WHEN {parse_number_sql("text", "INT")} IS NOT NULL THEN 1 WHEN {parse_number_sql("text", "BIGINT")} IS NOT NULL THEN 2
                WHEN {parse_number_sql("text", "DOUBLE")} IS NOT NULL THEN 3 WHEN text <> '' THEN 4 END AS width
    FROM positions LEFT JOIN lines USING (source)
)
SELECT source, position, ['int', 'bigint', 'double', 'string'][coalesce(max(width), 4)] AS inferred_type,
       count(*) FILTER (text = '') AS null_values, count(*) FILTER (width <= 2) AS integer_values,
       count(*) FILTER (width = 3) AS double_values, count(*) FILTER (width = 4) AS string_values
FROM widths GROUP BY source, position
"""


def typed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user id, movie id and rating of each line where all three parse, keeping duplicates."""
    return ingest.ingest_typed_ratings(
        restore_source_files(Export(spark, data_dir), ["ratings"]),
        Database.scratch(spark),
    )


TYPED_RATINGS_SQL = f"""
SELECT * FROM (
    SELECT {parse_number_sql("trim(fields[1], ' ')", "BIGINT")} AS user_id,
           {parse_number_sql("trim(fields[2], ' ')", "BIGINT")} AS movie_id,
           {parse_number_sql("trim(fields[3], ' ')", "DOUBLE")} AS rating
    FROM ({split_lines_sql("rating_lines")})
) WHERE COLUMNS(*) IS NOT NULL
"""


def ingest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three source files into raw tables, and count total, corrupt and incomplete rows per table."""
    return ingest.ingest_raw(
        restore_source_files(Export(spark, data_dir)), Database.scratch(spark)
    )


INGEST_RAW_SQL = " UNION ALL ".join(
    f"""
    SELECT 'raw_{name}s' AS table_name, count(*) AS row_count, count(corrupt_record) AS corrupt_rows,
           count(*) FILTER (corrupt_record IS NULL AND ({" IS NULL OR ".join(types)} IS NULL)) AS incomplete_rows
    FROM ({parse_records_sql(f"{name}_lines", **types)})
    """
    for name, types in {
        "rating": RATING_TYPES,
        "movie": MOVIE_TYPES,
        "user": USER_TYPES,
    }.items()
)


def files_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the source files, and read each user's top recommendation from the output tables."""
    return full_run.run_full_pipeline(
        restore_source_files(Export(spark, data_dir)), Database.scratch(spark)
    ).top_picks()
