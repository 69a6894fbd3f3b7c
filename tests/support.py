"""Helpers for building small test tables and comparing results."""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwise import schemas
from reelwise.storage.database import Database


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples. `schema` may be a StructType, a DDL string or the name of a declared table."""
    if isinstance(schema, str):
        schema = schemas.TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_export(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a Parquet export with the given rows and return its path. All other tables are written empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against an export and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match in any order, allowing for floating-point rounding."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert len(actual) == len(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    order_by = ", ".join(
        [f'"{name}"' for name in exact_columns]
        + [f'round("{name}", 6)' for name in float_columns]
    )
    actual, expected = (
        duckdb.from_arrow(table).order(order_by).to_arrow_table()
        for table in (actual, expected)
    )
    for name in exact_columns:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name],
            expected[name].cast(pa.float64()),
            rtol=1e-9,
            atol=1e-12,
            err_msg=name,
        )


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage that ran inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_attempts = map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    stages.extend(stage for stage in stage_attempts if stage.numCompleteTasks())
    assert stages


def corrupt_files(*files: Path) -> None:
    """Corrupt data files so that any attempt to read them fails."""
    assert files
    for file in files:
        file.write_text("not Parquet")


def get_table_folder(database: Database, table: str) -> Path:
    """Return the directory containing a table's current files."""
    return Path(database.release(table).removeprefix("file:"))


def reopen_database(database: Database) -> Database:
    """Drop the database's catalog entries and reopen it, simulating a new process without a persistent metastore."""
    for table in database.spark.catalog.listTables(database.name):
        database.spark.sql(
            f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {database.qualified(table.name)}"
        )
    return Database(database.spark, database.name, database.location, database.run_id)
