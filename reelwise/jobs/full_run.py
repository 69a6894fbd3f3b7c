"""End-to-end pipeline, from source files to the dashboard tables.

If the database has a `run_id`, restarting an interrupted run builds only the remaining tables.
"""

from pyspark.sql import DataFrame

from reelwise.jobs import clean, gold, ingest, reports, training
from reelwise.jobs.dashboard import Dashboard
from reelwise.models.als import IMPLICIT, AlsSettings
from reelwise.schemas import LIST_LENGTH
from reelwise.sources.delivery import Delivery
from reelwise.storage.database import Database


def run_clean_pipeline(source_files: Delivery, database: Database) -> DataFrame:
    """Build the raw and clean layers and report the clean tables' join key coverage per rated movie."""
    ingest.ingest_raw(source_files, database)
    clean.build_clean(database)
    return reports.compute_clean_layer_coverage(database)


def run_full_pipeline(
    source_files: Delivery,
    database: Database,
    n: int = LIST_LENGTH,
    settings: AlsSettings = IMPLICIT,
) -> Dashboard:
    """Build all layers and reports, and return a dashboard backed by them."""
    ingest.ingest_raw(source_files, database)
    clean.build_clean(database)
    reports.build_catalog_reports(database)
    gold.build_recommendations(database, n, settings)
    reports.build_segment_summary(database)
    training.evaluate_baseline(database)
    return Dashboard(database)
