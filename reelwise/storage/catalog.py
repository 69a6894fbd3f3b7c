"""Spark catalog helpers. Altering or dropping an external table leaves its data files untouched."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from reelwise.functions.names import quoted

SESSION_CATALOG = "spark_catalog"


class ManagedTableError(ValueError):
    """A name stands for a view or a managed table, which would be lost for good with its catalog entry."""


def require_catalog(spark: SparkSession, name: str) -> None:
    """Raise if the catalog is not configured. Spark would otherwise treat its name as a database name."""
    if name != SESSION_CATALOG and not spark.conf.get(
        f"spark.sql.catalog.{name}", None
    ):
        raise ValueError(
            f"There is no catalog {name}. Configure it as spark.sql.catalog.{name}."
        )


def database_location(spark: SparkSession, namespace: str) -> str | None:
    """Return the database's location, or None if it is not in the catalog."""
    if not spark.catalog.databaseExists(namespace):
        return None
    return dict(spark.sql(f"DESCRIBE DATABASE {namespace}").collect()).get("Location")


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """List the tables in a database, excluding views."""
    # `listTables` can fail while another thread drops a temporary view. Temporary views have no namespace.
    names = [
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {namespace}").collect()
        if row.namespace
    ]
    return [
        name
        for name in names
        if table_type(spark, f"{namespace}.{quoted(name)}") in ("EXTERNAL", "MANAGED")
    ]


def table_type(spark: SparkSession, name: str) -> str | None:
    """Return 'EXTERNAL', 'MANAGED' or 'VIEW', or None if the table does not exist."""
    return _describe_table(spark, name).get("Type")


def table_format(spark: SparkSession, name: str) -> str:
    """Return the table's format as recorded in the catalog, in lowercase."""
    return _describe_table(spark, name)["Provider"].lower()


def register_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    partition_by: str | None,
    file_format: str,
) -> None:
    """Register an external table at `location`, repointing any existing external table with the same name."""
    if metadata := _describe_table(spark, name):
        if metadata.get("Location") == location:
            return
        if metadata.get("Type") != "EXTERNAL":
            raise ManagedTableError(
                f"{name} is a managed table or a view, and hides the table at {location}."
            )
        is_unpartitioned = (
            partition_by is None and "# Partition Information" not in metadata
        )
        if (
            is_unpartitioned
            and metadata.get("Provider") == file_format
            and spark.table(name).schema == schema
        ):
            # Use a single catalog operation so SQL readers never find the table missing.
            spark.sql(f"ALTER TABLE {name} SET LOCATION ?", [location])
            return
        spark.sql(f"DROP TABLE {name}")
    partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING {file_format} {partition_clause} LOCATION ?",
        [location],
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    if not spark.catalog.tableExists(name):
        return {}
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
