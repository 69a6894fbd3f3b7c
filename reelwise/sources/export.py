"""Read the service's exported tables from a directory of `<table>.parquet` files or subdirectories."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelwise import schemas

BYTES_PER_MICRO_BATCH = 64 * 2**30


@dataclass(frozen=True)
class Export:
    """Reader for the tables in `schemas.TABLES`, using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read an entire table."""
        return self.spark.read.schema(schemas.TABLES[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream with size-limited micro-batches."""
        # Streaming file sources only accept directories and globs. This glob also supports a single file.
        path_glob = f"{self.folder}/{{{table}}}.parquet"
        reader = self.spark.readStream.schema(schemas.TABLES[table])
        return reader.option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH).parquet(
            path_glob
        )
