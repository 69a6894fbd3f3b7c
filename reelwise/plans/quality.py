"""Queries that profile, clean and validate the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from reelwise import schemas
from reelwise.jobs import clean
from reelwise.operators import cleaning, profiling, validation
from reelwise.operators.assembly import union_with_label
from reelwise.plans.inputs import Inputs
from reelwise.plans.shared_sql import RATING_NOT_NAN, SHARED_CTES, utc_date_sql
from reelwise.sources.delivery import SOURCES
from reelwise.storage.database import Database


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw ratings, movies and users: type, missing values and summary statistics."""
    inputs = Inputs(spark, data_dir)
    return union_with_label(
        "table_name",
        {table: profiling.profile_columns(inputs.read(table)) for table in SOURCES},
    )


PROFILE_RAW_TABLES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name, {position} AS position,
           '{column.dataType.simpleString()}' AS data_type, count(*) AS row_count,
           {len(schemas.TABLES[table])} AS column_count, count(*) - count(value) AS null_count,
           count(value) - count(number) - count(text) AS nan_count, count(number) + count(text) AS value_count,
           avg(number) AS mean, stddev_samp(number) AS stddev, min(number) AS min_number, max(number) AS max_number,
           min(text) AS min_text, max(text) AS max_text
    FROM (SELECT {column.name} AS value, if(typeof(value) = 'VARCHAR', value::VARCHAR, NULL) AS text,
                 if(text IS NULL AND value::VARCHAR NOT LIKE '%nan', try_cast(value AS DOUBLE), NULL) AS number
          FROM {table})
    """
    for table in SOURCES
    for position, column in enumerate(schemas.TABLES[table], start=1)
)


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, complete ratings with their UTC date."""
    return cleaning.clean_ratings(Inputs(spark, data_dir).read("ratings"))


CLEAN_RATINGS_SQL = (
    f"{SHARED_CTES} SELECT *, {utc_date_sql('ts')} AS rating_date FROM clean_ratings"
)


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, complete catalog rows with genres parsed into an array."""
    return Inputs(spark, data_dir).clean_movies()


CLEAN_MOVIES_SQL = f"{SHARED_CTES} SELECT *, string_split(genres, '|') AS genres_list FROM clean_movies"


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, complete user rows."""
    return Inputs(spark, data_dir).clean_users()


CLEAN_USERS_SQL = f"{SHARED_CTES} SELECT * FROM clean_users"


def build_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three clean tables, and count the duplicate and incomplete rows dropped from each."""
    return clean.build_clean(Inputs(spark, data_dir).database())


BUILD_CLEAN_SQL = SHARED_CTES + " UNION ALL ".join(
    f"""
    SELECT 'clean_{table}' AS table_name, rows_in, rows_in - different AS duplicate_rows,
           different - rows_out AS incomplete_rows, rows_out, '{names}' AS column_names
    FROM (SELECT (SELECT count(*) FROM {table}) AS rows_in, (SELECT count(*) FROM clean_{table}) AS rows_out,
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS different)
    """
    for table, names in {
        "ratings": "user_id,movie_id,rating,ts,rating_date",
        "movies": "movie_id,title,genres,genres_list",
        "users": "user_id,gender,age,occupation,zip_code",
    }.items()
)


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest clean ratings."""
    return profiling.get_latest_ratings(Inputs(spark, data_dir).complete_ratings())


PREVIEW_RATINGS_SQL = f"""{SHARED_CTES}
SELECT row_number() OVER (ORDER BY ts DESC, user_id, movie_id, rating)::INT AS rank, *
FROM clean_ratings QUALIFY rank <= 5
"""


def rating_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users, movies and clean ratings, and compute the density of the rating matrix."""
    return profiling.rating_cardinalities(Inputs(spark, data_dir).clean_ratings())


RATING_CARDINALITIES_SQL = f"""{SHARED_CTES}
SELECT *, rated_pairs / nullif(unique_users * unique_movies, 0) AS density
FROM (SELECT count(DISTINCT user_id) AS unique_users, count(DISTINCT movie_id) AS unique_movies,
             count(*) AS total_ratings, (SELECT count(*) FROM seen) AS rated_pairs
      FROM clean_ratings)
"""


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return ratings with missing or out-of-range values, or an unknown user or movie."""
    inputs = Inputs(spark, data_dir)
    # Read without the declared schema, because the files' own schema is being validated.
    ratings = spark.read.parquet(inputs.path("ratings"))
    return clean.quarantine_ratings(
        Database.scratch(spark), ratings, inputs.read("users"), inputs.read("movies")
    )


VALIDATE_RATINGS_SQL = f"""
SELECT *, CASE WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR ts IS NULL OR NOT {RATING_NOT_NAN}
                    THEN 'missing_value'
               WHEN rating < 1 OR rating > 5 THEN 'bad_rating'
               WHEN NOT EXISTS (FROM users u WHERE u.user_id = r.user_id) THEN 'unknown_user'
               WHEN NOT EXISTS (FROM movies m WHERE m.movie_id = r.movie_id) THEN 'unknown_movie' END AS reason
FROM ratings r WHERE reason IS NOT NULL
"""


def validate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate movie and user ids, and the columns in which their rows differ."""
    inputs = Inputs(spark, data_dir)
    keys = {"movies": "movie_id", "users": "user_id"}
    return union_with_label(
        "table_name",
        {
            name: validation.find_duplicate_keys(inputs.read(name), key)
            for name, key in keys.items()
        },
    )


VALIDATE_DIMENSION_KEYS_SQL = SHARED_CTES + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS id, count(*) AS row_count, count(DISTINCT t) AS versions,
           (SELECT count(*) FROM clean_{table} c WHERE c.{key} = t.{key}) AS clean_versions,
           concat_ws(',', {", ".join(f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in non_key_columns)})
               AS differing_columns
    FROM {table} t WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1
    """
    for table, (key, *non_key_columns) in {
        "movies": schemas.MOVIES.names,
        "users": schemas.USERS.names,
    }.items()
)
