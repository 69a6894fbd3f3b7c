"""Queries that create a database and then report on it or migrate it."""

from pyspark.sql import DataFrame, SparkSession

from reelwise import schemas
from reelwise.jobs import clean, ingest, migration, reports, tables
from reelwise.plans.inputs import Inputs
from reelwise.plans.reports import GENRE_COUNTS_SQL, MOST_RATED_TITLES_SQL
from reelwise.plans.segments import SEGMENT_SUMMARY_SQL
from reelwise.plans.shared_sql import SHARED_CTES
from reelwise.storage.database import Database

MIGRATED_TABLES = [
    "ratings",
    "movies",
    "users",
    "rating_feed",
    "user_factors",
    "movie_factors",
    "published_recs",
]


def report_stored_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a database overview: row and null counts, most rated titles, genres and segments."""
    database = Database.scratch(spark)
    ingest.register_raw_tables(Inputs(spark, data_dir), database)
    clean.build_clean(database)
    return reports.build_overview(database)


_SIZES_AND_GAPS = [
    f"SELECT 'rows', '{layer}_{table}', count(*), NULL FROM {prefix}{table}"
    for table in tables.RAW_TABLES
    for layer, prefix in (("raw", ""), ("clean", "clean_"))
] + [
    f"SELECT 'nulls', 'raw_{table}.{column}', count(*) - count({column}), NULL FROM {table}"
    for table in tables.RAW_TABLES
    for column in schemas.TABLES[table].names
]

REPORT_STORED_DATABASE_SQL = f"""{SHARED_CTES}
SELECT 'titles' AS section, title AS label, total_ratings AS total, avg_rating AS average FROM ({MOST_RATED_TITLES_SQL})
UNION ALL SELECT 'genres', genre, movie_count, NULL FROM ({GENRE_COUNTS_SQL})
UNION ALL SELECT 'segments', cluster_name, users_count, cluster_avg_rating FROM ({SEGMENT_SUMMARY_SQL})
UNION ALL {" UNION ALL ".join(_SIZES_AND_GAPS)}
"""


def migrate_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a Parquet database to ORC, and report column statistics and mismatched row counts."""
    inputs = Inputs(spark, data_dir)
    source = Database.scratch(spark)
    for table in MIGRATED_TABLES:
        source.link(table, inputs.path(table), schemas.TABLES[table])
    return migration.migrate(source, Database.scratch(spark, table_format="orc"))


MIGRATE_DATABASE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position, 'orc' AS format,
           count(*) AS row_count, count(*) - count({column}) AS null_count,
           count(DISTINCT {column}) AS distinct_values, 0::BIGINT AS differing_rows
    FROM {table}
    """
    for table in MIGRATED_TABLES
    for position, column in enumerate(schemas.TABLES[table].names, start=1)
)
