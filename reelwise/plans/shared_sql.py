"""SQL fragments shared by the DuckDB versions of the queries."""

from reelwise.functions.dates import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS

TS_IN_RANGE = f"ts BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS}"

# DuckDB evaluates `isnan` against Parquet statistics, which exclude NaN, so compare as a string instead.
RATING_NOT_NAN = "rating::VARCHAR NOT LIKE '%nan'"

WIDE_COLUMNS = ", ".join(
    f"max(movie_id) FILTER (rank = {rank}) AS movie_{rank}, max(score) FILTER (rank = {rank}) AS score_{rank}"
    for rank in range(1, 6)
)


def utc_date_sql(seconds: str) -> str:
    """Build a SQL expression that converts epoch seconds to a UTC date, or null if out of range."""
    return f"CASE WHEN {seconds} BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS} THEN epoch_ms({seconds} * 1000)::DATE END"


def user_segments_sql(ratings_table: str) -> str:
    """Build a query that segments the users in a table of typed ratings."""
    return f"""
        SELECT *, CASE WHEN rating_count <= avg(rating_count) OVER () THEN 2 WHEN avg_rating >= 4 THEN 0 ELSE 1 END
                  AS cluster
        FROM (SELECT user_id, avg(rating) AS avg_rating, count(*) AS rating_count FROM {ratings_table} GROUP BY user_id)
    """


def _valid_vectors_sql(factors_table: str) -> str:
    return f"""
        SELECT * REPLACE (features::DOUBLE[] AS features) FROM {factors_table}
        WHERE len(features) = 50 AND len(list_filter(features, lambda x: isfinite(x))) = 50
    """


_SLOTS_SQL = " UNION ALL ".join(
    f"SELECT user_id, {rank} AS rank, movie_{rank} AS movie_id, score_{rank} AS score FROM published_recs"
    for rank in range(1, 6)
)

SHARED_CTES = f"""
WITH RECURSIVE
clean_ratings AS (SELECT DISTINCT * FROM ratings WHERE COLUMNS(*) IS NOT NULL AND {RATING_NOT_NAN}),
clean_movies AS (SELECT DISTINCT * FROM movies WHERE COLUMNS(*) IS NOT NULL),
clean_users AS (SELECT DISTINCT * FROM users WHERE COLUMNS(*) IS NOT NULL),
complete_feed AS (SELECT * FROM rating_feed WHERE COLUMNS(*) IS NOT NULL AND {RATING_NOT_NAN}),
clean_feed AS (SELECT DISTINCT user_id, movie_id, rating, ts FROM complete_feed),
typed AS (
    SELECT user_id, movie_id, rating,
           if(('0x' || md5(concat_ws(':', 42, user_id, movie_id))[:8])::BIGINT % 100 < 80, 'train', 'test') AS split
    FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND {RATING_NOT_NAN}
),
typed_feed AS (SELECT * FROM rating_feed WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND {RATING_NOT_NAN}),
training AS (SELECT * FROM typed WHERE split = 'train'),
test AS (SELECT * FROM typed WHERE split = 'test'),
seen AS (SELECT DISTINCT user_id, movie_id FROM clean_ratings),
movie_genres AS (
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM clean_movies)
    WHERE genre <> ''
),
entries AS (SELECT * FROM clean_movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title, genres) = 1),
user_vectors AS ({_valid_vectors_sql("user_factors")}),
movie_vectors AS ({_valid_vectors_sql("movie_factors")}),
slots AS ({_SLOTS_SQL})
"""


def split_lines_sql(table: str) -> str:
    """Build a query that returns each non-blank line of `table` as `text`, along with its split `fields`."""
    return rf"""
        SELECT *, string_split(text, '::') AS fields
        FROM (SELECT * EXCLUDE (line), unnest(regexp_split_to_array(line, '[\r\n]')) AS text FROM {table})
        WHERE regexp_matches(text, '\S')
    """


def parse_number_sql(expr: str, sql_type: str) -> str:
    """Build a SQL expression that casts a string to `sql_type`, or null unless it is a plain number in range."""
    pattern = r"[+-]?[0-9]+(\.[0-9]+)?" if sql_type == "DOUBLE" else "[+-]?[0-9]+"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {sql_type}) END"


def parse_records_sql(table: str, *passthrough: str, **types: str) -> str:
    """Build a query that parses raw lines into typed columns and `corrupt_record`, after any `passthrough` columns."""
    raw_fields = {
        name: f"nullif(fields[{position}], '')"
        for position, name in enumerate(types, start=1)
    }
    values = {
        name: (
            raw_fields[name]
            if sql_type == "VARCHAR"
            else parse_number_sql(raw_fields[name], sql_type)
        )
        for name, sql_type in types.items()
    }
    is_parseable = " AND ".join(
        f"({raw_fields[name]} IS NULL OR {values[name]} IS NOT NULL)" for name in types
    )
    columns = ", ".join(
        [
            *passthrough,
            *[f"CASE WHEN sound THEN {values[name]} END AS {name}" for name in types],
        ]
    )
    return f"""
        SELECT {columns}, CASE WHEN NOT sound THEN text END AS corrupt_record
        FROM (SELECT *, len(fields) = {len(types)} AND {is_parseable} AS sound FROM ({split_lines_sql(table)}))
    """


RATING_TYPES = {
    "user_id": "BIGINT",
    "movie_id": "BIGINT",
    "rating": "DOUBLE",
    "ts": "BIGINT",
}
MOVIE_TYPES = {"movie_id": "BIGINT", "title": "VARCHAR", "genres": "VARCHAR"}
USER_TYPES = {
    "user_id": "BIGINT",
    "gender": "VARCHAR",
    "age": "INT",
    "occupation": "INT",
    "zip_code": "VARCHAR",
}
