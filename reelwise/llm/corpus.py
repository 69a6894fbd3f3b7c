"""Helpers for reading text corpus tables and locating public tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.sources.export import Export


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `pages` or `embeddings` without enforcing a schema."""
    return spark.read.parquet(Export(spark, data_dir).path(table))


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(column, F.lit("")).cast("binary")


def text_digest(column: str = "text") -> Column:
    """Return a 16-byte hash of a text column for use as a join or grouping key, treating null as an empty string."""
    return F.unhex(F.sha2(text_bytes(column), 256).substr(1, 32))


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {file_name}.")
    return os.path.join(tokenizer_dir, file_name)
