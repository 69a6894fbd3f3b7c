"""Scratch storage for intermediate results that must survive executor loss.

Everything is written under the shared folder set by `spark.checkpoint.dir`. The setting is optional
only in local mode, which falls back to a temporary folder for the lifetime of the process.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelwise.session import temporary_settings
from reelwise.storage.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Delete a query's shuffle files as soon as it ends, instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_open_blocks: list[ExitStack] = []


@cache
def _temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="reelwise-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch root that the driver and all executors can read and write."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return Path(_temporary_folder().name).as_uri()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder and register it for cleanup."""
    parent = get_shared_folder(spark)
    name = f"{prefix}-{uuid.uuid4().hex}"
    register_cleanup(lambda: Folder(spark, parent).remove(name))
    return f"{parent}/{name}"


@contextmanager
def cleaning_up() -> Iterator[None]:
    """On exit, remove the scratch folders and databases created inside the block.

    DataFrames may still read from them lazily, so consume or write out results inside the block.
    """
    with ExitStack() as stack:
        _open_blocks.append(stack)
        stack.callback(_open_blocks.remove, stack)
        yield


def register_cleanup(callback: Callable, *args) -> None:
    """Register `callback` to run when the innermost `cleaning_up` block exits. No-op outside a block."""
    if _open_blocks:
        _open_blocks[-1].callback(callback, *args)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, for tables as large as the ratings and for iterative self-joins.

    This has more startup overhead than `materialize`, but the output is smaller and faster to rescan.
    It also resets Spark's size estimate, which a checkpoint keeps and each self-join squares until planning stalls.
    Upstream shuffle files are deleted, so a chain of calls holds only one step's shuffle files at a time.
    """
    folder = new_scratch_folder(df.sparkSession, "spool")
    with temporary_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
