"""Raw layer ingestion: load source files into tables without filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise import schemas
from reelwise.jobs.tables import RAW_TABLES
from reelwise.operators.assembly import row_counts, union_with_label
from reelwise.operators.cleaning import is_complete, parse_typed_ratings
from reelwise.sources.delimited import CORRUPT_RECORD, drop_corrupt_records
from reelwise.sources.delivery import Delivery
from reelwise.sources.export import Export
from reelwise.storage.database import Database

TYPED_RATINGS = "typed_ratings"
TYPED_RATINGS_AUDIT = "typed_ratings_audit"


def ingest_raw(source_files: Delivery, database: Database) -> DataFrame:
    """Overwrite the three raw tables from the source files and return record counts per table."""
    raw_dfs = {
        table: database.build(table, source_files.scan, source)
        for source, table in RAW_TABLES.items()
    }
    return union_with_label(
        "table_name",
        {table: _count_records(records) for table, records in raw_dfs.items()},
    )


def ingest_typed_ratings(source_files: Delivery, database: Database) -> DataFrame:
    """Write every line that starts with a parseable user, movie and rating, and audit row counts before and after."""
    text_df = source_files.scan_as_text("ratings")
    typed_df = database.write(TYPED_RATINGS, parse_typed_ratings(text_df))
    database.write(
        TYPED_RATINGS_AUDIT, row_counts(rows_before=text_df, rows_after=typed_df)
    )
    return typed_df


def register_raw_tables(export: Export, database: Database) -> None:
    """Register an export's typed tables as the raw layer without copying the data."""
    for source, table in RAW_TABLES.items():
        database.link(table, export.path(source), schemas.TABLES[source])


def read_raw(database: Database, table: str) -> DataFrame:
    """Read a raw table, excluding corrupt records."""
    return drop_corrupt_records(database.read(table))


def _count_records(records: DataFrame) -> DataFrame:
    is_corrupt = F.col(CORRUPT_RECORD).isNotNull()
    return records.agg(
        F.count("*").alias("row_count"),
        F.count_if(is_corrupt).alias("corrupt_rows"),
        F.count_if(~is_corrupt & ~is_complete(records.drop(CORRUPT_RECORD))).alias(
            "incomplete_rows"
        ),
    )
