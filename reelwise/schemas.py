"""Declared schemas of the rating service's tables, and constants shared by all jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LIST_LENGTH = 5
VECTOR_LENGTH = 50

# Bounds of the rating scale, and the minimum rating that counts as a like.
MIN_RATING = 1.0
MAX_RATING = 5.0
LIKE_THRESHOLD = 4.0

SEED = 42

USER_MOVIE_KEY = ["user_id", "movie_id"]
RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def list_schema(length: int) -> StructType:
    """Build the wide recommendation schema: `user_id`, then `movie_1, score_1, ...` for `length` ranks, best first."""
    schema = _schema(user_id=LongType())
    for rank in range(1, length + 1):
        schema.add(f"movie_{rank}", LongType()).add(f"score_{rank}", DoubleType())
    return schema


RATINGS = _schema(
    user_id=LongType(), movie_id=LongType(), rating=DoubleType(), ts=LongType()
)
MOVIES = _schema(movie_id=LongType(), title=StringType(), genres=StringType())
USERS = _schema(
    user_id=LongType(),
    gender=StringType(),
    age=IntegerType(),
    occupation=IntegerType(),
    zip_code=StringType(),
)

TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "users": USERS,
    "rating_lines": _schema(
        line_id=LongType(), file_name=StringType(), line=StringType()
    ),
    "movie_lines": _schema(line_id=LongType(), line=StringType()),
    "user_lines": _schema(line_id=LongType(), line=StringType()),
    "rating_feed": StructType(
        [*_schema(feed_id=LongType(), received_at=TimestampNTZType()), *RATINGS]
    ),
    "lookup_requests": _schema(
        request_id=LongType(),
        requested_at=TimestampNTZType(),
        user_id=LongType(),
        top_n=IntegerType(),
    ),
    "user_factors": _schema(user_id=LongType(), features=ArrayType(FloatType())),
    "movie_factors": _schema(movie_id=LongType(), features=ArrayType(FloatType())),
    "published_recs": list_schema(LIST_LENGTH),
}


class SchemaMismatchError(ValueError):
    """Raised when a table's column names or types do not match its declared schema."""


def require_schema(actual: StructType, expected: StructType) -> None:
    """Raise `SchemaMismatchError` if column names, order or types differ from the expected schema."""
    if actual.simpleString() != expected.simpleString():
        raise SchemaMismatchError(
            f"Expected {expected.simpleString()} but found {actual.simpleString()}."
        )
