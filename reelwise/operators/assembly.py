"""Helpers for building small summary tables from the results of several steps."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_with_label(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames by name, prepending a `label_column` that identifies each row's source."""
    labelled_dfs = [
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df), labelled_dfs)


def row_counts(**tables: DataFrame) -> DataFrame:
    """Return a single row with each table's row count under its keyword, e.g. before and after cleaning."""
    spark = next(iter(tables.values())).sparkSession
    return spark.range(1).select(
        [df.agg(F.count("*")).scalar().alias(name) for name, df in tables.items()]
    )


def create_metrics_table(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small metrics DataFrame from rows and a DDL schema, using Arrow to avoid starting a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))
