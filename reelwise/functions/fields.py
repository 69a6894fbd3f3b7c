"""Column expressions for parsing lines and fields of delimited text.

Spark's casts are lenient: they trim whitespace and accept 'NaN' and '1e3'. The source files allow
only plain digits, so every number is validated against a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

SEPARATOR = "::"

# Candidate types for schema inference, narrowest first.
FIELD_TYPES = ("int", "bigint", "double", "string")

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return ~line.rlike(r"\S")


def split_lines(text: Column) -> Column:
    """Split text on every carriage return and line feed."""
    return F.split(text, r"[\r\n]")


def split_fields(line: Column, separator: str = SEPARATOR) -> Column:
    """Split a line on a literal separator, left to right, without quote handling or trimming."""
    return F.split(line, rf"\Q{separator}\E")


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as the given type. Malformed or out-of-range numbers become null."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(_DECIMAL), text.try_cast(data_type))
    raise TypeError(
        f"Delimited fields are text or numbers, not {data_type.simpleString()}."
    )


def narrowest_type(text: Column) -> Column:
    """Return the `FIELD_TYPES` index of the narrowest type that can represent a field, or null for a null field."""
    is_integer = text.rlike(_INTEGER)
    return (
        F.when(is_integer & text.try_cast("int").isNotNull(), FIELD_TYPES.index("int"))
        .when(
            is_integer & text.try_cast("bigint").isNotNull(),
            FIELD_TYPES.index("bigint"),
        )
        .when(text.rlike(_DECIMAL), FIELD_TYPES.index("double"))
        .when(text.isNotNull(), FIELD_TYPES.index("string"))
    )
