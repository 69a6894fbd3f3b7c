"""Ingest rating files into the raw layer as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.fields import is_blank, split_lines
from reelwise.schemas import RATING_COLUMNS, RATINGS
from reelwise.scratch import materialize
from reelwise.sources.delimited import CORRUPT_RECORD, parse_lines, drop_corrupt_records
from reelwise.storage.batches import KeyedTable, LogTable
from reelwise.storage.database import Database
from reelwise.streaming.job import StreamJob

_LOADED_SCHEMA = (
    "file_name string, user_id bigint, movie_id bigint, rating double, ts bigint"
)
_QUARANTINE_SCHEMA = f"file_name string, {CORRUPT_RECORD} string"
_FILE_STATS_SCHEMA = "file_name string, loaded_rows bigint, corrupt_rows bigint, rating_sum double, min_ts bigint, max_ts bigint"


def read_line_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read text files arriving in a directory as a stream of (file_name, line)."""
    return spark.readStream.text(input_dir).select(
        "_metadata.file_name", F.col("value").alias("line")
    )


class RatingFileIngest(StreamJob):
    """Parse a stream of (file_name, line) into a raw table, quarantine corrupt records and maintain per-file stats."""

    name = "rating_file_ingest"

    def __init__(self, database: Database, lines_df: DataFrame):
        split_df = lines_df.select(
            "file_name", F.explode(split_lines(F.col("line"))).alias("line")
        )
        super().__init__(
            database, parse_lines(split_df.filter(~is_blank(F.col("line"))), RATINGS)
        )
        self.loaded = LogTable(database, "raw_streamed_ratings", _LOADED_SCHEMA)
        self.quarantine = LogTable(database, "corrupt_rating_lines", _QUARANTINE_SCHEMA)
        self.tallies = KeyedTable(
            database, "rating_file_tallies", _FILE_STATS_SCHEMA, keys=["file_name"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = materialize(batch_df)
        self.loaded.append(batch_id, drop_corrupt_records(records_df))
        self.quarantine.append(
            batch_id,
            records_df.filter(F.col(CORRUPT_RECORD).isNotNull()).drop(*RATING_COLUMNS),
        )

        # A file's lines can span batches, so merge the new rows into its previous stats.
        prior_df = self.tallies.read(
            before=batch_id, matching=records_df.select("file_name")
        )
        is_corrupt = F.col(CORRUPT_RECORD).isNotNull().cast("bigint")
        increments_df = records_df.select(
            "file_name", 1 - is_corrupt, is_corrupt, "rating", "ts", "ts"
        ).toDF(*prior_df.columns)
        file_stats_df = (
            prior_df.unionByName(increments_df)
            .groupBy("file_name")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("loaded_rows", "corrupt_rows", "rating_sum")
                ],
                F.min("min_ts").alias("min_ts"),
                F.max("max_ts").alias("max_ts"),
            )
        )
        self.tallies.upsert(batch_id, file_stats_df)

    def result(self) -> DataFrame:
        return self.tallies.read()
