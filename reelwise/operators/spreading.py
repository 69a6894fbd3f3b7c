"""Repartitioning that keeps partition size stable as a table grows.

Before a shuffle, Spark runs a hash- or sort-based partial aggregation in each task. When keys
are nearly unique, this saves nothing, exhausts task memory and spills to disk. Repartitioning
by key first defers aggregation until after the shuffle, with a bounded number of rows per task.
"""

import math

from pyspark.sql import DataFrame

from reelwise.session import core_count

ROWS_PER_TASK = 2**20


def repartition_by_size(
    rows: DataFrame, *keys: str, size: int | None = None
) -> DataFrame:
    """Repartition by `keys` into enough partitions for `size` rows. Triggers a count if `size` is omitted."""
    num_partitions = math.ceil((rows.count() if size is None else size) / ROWS_PER_TASK)
    return rows.repartition(max(core_count(rows.sparkSession), num_partitions), *keys)
