"""Read, write and parse headerless, `::`-delimited text files with one record per line.

Spark's CSV reader is unsuitable here: it treats quotes in titles as quoting, trims numbers
and drops extra fields. The files are read as plain text instead, which is equally splittable,
and parsed with built-in expressions.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelwise.functions import fields
from reelwise.functions.fields import FIELD_TYPES, SEPARATOR

CORRUPT_RECORD = "corrupt_record"

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# Gzip files are not splittable, so cap the size of each file that a single task must read.
LINES_PER_COMPRESSED_FILE = 2**19


def read_lines(spark: SparkSession, path: str, encoding: str = UTF_8) -> DataFrame:
    """Read the non-blank lines of a file or folder into a `line` column."""
    text = F.col("value")
    if encoding != UTF_8:
        # The text source preserves each line's raw bytes, so they can be decoded after reading.
        text = F.decode(text.cast("binary"), encoding)
    return (
        spark.read.text(path)
        .select(text.alias("line"))
        .filter(~fields.is_blank(F.col("line")))
    )


def write_lines(
    lines: DataFrame, path: str, encoding: str = UTF_8, compressed: bool = False
) -> None:
    """Write the `line` column to a new folder of text files. With ISO-8859-1, unencodable characters become '?'."""
    text = F.col("line")
    if encoding == LATIN_1:
        text = F.regexp_replace(text, r"[^\x00-\xFF]", "?")
    options = (
        {"compression": "gzip", "maxRecordsPerFile": LINES_PER_COMPRESSED_FILE}
        if compressed
        else {}
    )
    lines.select(F.encode(text, encoding).cast("string")).write.options(**options).text(
        path
    )


def parse_lines(
    lines: DataFrame, schema: StructType, separator: str = SEPARATOR
) -> DataFrame:
    """Parse the `line` column into the schema's columns, matched by position, and `corrupt_record`.

    A line with the wrong field count or an unparseable number never fails the job: its fields
    are all null and `corrupt_record` holds the raw text. Other columns of `lines` pass through.
    """
    raw_fields = {
        column.name: F.col(f"field_{index}") for index, column in enumerate(schema)
    }
    values = {
        column.name: fields.parse_field(raw_fields[column.name], column.dataType)
        for column in schema
    }
    parse_checks = [
        raw_fields[name].isNull() | F.col(name).isNotNull() for name in schema.names
    ]
    parsed = (
        _with_fields(lines, len(schema), separator)
        .withColumns(values)
        .withColumn(
            "is_sound", reduce(and_, parse_checks, F.col("field_count") == len(schema))
        )
    )
    return parsed.select(
        *[name for name in lines.columns if name != "line"],
        *[F.when(F.col("is_sound"), F.col(name)).alias(name) for name in schema.names],
        F.when(~F.col("is_sound"), F.col("line")).alias(CORRUPT_RECORD),
    )


def drop_corrupt_records(records: DataFrame) -> DataFrame:
    """Drop corrupt records and the `corrupt_record` column. No-op if the column is absent."""
    if CORRUPT_RECORD not in records.columns:
        return records
    return records.filter(F.col(CORRUPT_RECORD).isNull()).drop(CORRUPT_RECORD)


def parse_text_columns(
    lines: DataFrame, names: Sequence[str], separator: str = SEPARATOR
) -> DataFrame:
    """Parse the leading fields of each line into string columns, named by position. Missing fields are null."""
    columns = [F.col(f"field_{index}").alias(name) for index, name in enumerate(names)]
    return _with_fields(lines, len(names), separator).select(columns)


def infer_field_types(
    lines: DataFrame, field_count: int, separator: str = SEPARATOR
) -> DataFrame:
    """Infer the narrowest type that fits all values at each 1-based position, with value counts by type.

    Uses every line with exactly `field_count` fields. An all-null position defaults to string.
    """
    types = {
        f"type_{index}": fields.narrowest_type(F.col(f"field_{index}"))
        for index in range(field_count)
    }
    typed = (
        _with_fields(lines, field_count, separator)
        .filter(F.col("field_count") == field_count)
        .withColumns(types)
    )
    summaries = [
        _type_summary(position, F.col(name))
        for position, name in enumerate(types, start=1)
    ]
    return typed.agg(F.array(*summaries).alias("positions")).select(
        F.inline("positions")
    )


def infer_schema(
    lines: DataFrame, names: Sequence[str], separator: str = SEPARATOR
) -> StructType:
    """Infer a schema for `parse_lines` from the data, using the given column names."""
    inferred = infer_field_types(lines, len(names), separator).collect()
    return StructType.fromDDL(
        ", ".join(
            f"`{names[row.position - 1]}` {row.inferred_type}"
            for row in sorted(inferred)
        )
    )


def _with_fields(lines: DataFrame, count: int, separator: str) -> DataFrame:
    """Add `field_count` and string columns `field_0`, `field_1`, ..., which are null if empty or missing."""
    # Exploding a one-element array keeps the same rows, but stops Spark from inlining the split into each later filter.
    split_lines = lines.withColumn(
        "pieces", F.explode(F.array(fields.split_fields(F.col("line"), separator)))
    )
    raw_fields = {
        f"field_{index}": F.nullif(F.get("pieces", index), F.lit(""))
        for index in range(count)
    }
    return split_lines.withColumns({**raw_fields, "field_count": F.size("pieces")})


def _type_summary(position: int, field_type: Column) -> Column:
    double_index = FIELD_TYPES.index("double")
    string_index = FIELD_TYPES.index("string")
    return F.struct(
        F.lit(position).alias("position"),
        F.get(
            F.lit(list(FIELD_TYPES)), F.coalesce(F.max(field_type), F.lit(string_index))
        ).alias("inferred_type"),
        F.count_if(field_type.isNull()).alias("null_values"),
        F.count_if(field_type < double_index).alias("integer_values"),
        F.count_if(field_type == double_index).alias("double_values"),
        F.count_if(field_type == string_index).alias("string_values"),
    )
