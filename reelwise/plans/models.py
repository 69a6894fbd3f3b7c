"""Queries that prepare training data, fit models and evaluate them."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.jobs import training
from reelwise.models import baselines, cold_start, evaluation
from reelwise.operators import matrix, splits
from reelwise.operators.assembly import union_with_label
from reelwise.plans.inputs import Inputs
from reelwise.plans.shared_sql import SHARED_CTES, user_segments_sql
from reelwise.storage.database import Database


def split_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the typed ratings 80/20, keeping all ratings of a user-movie pair in the same split."""
    return splits.split_by_key(Inputs(spark, data_dir).typed_ratings())


SPLIT_BY_PAIR_SQL = f"{SHARED_CTES} SELECT * FROM typed"


def split_at_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the clean ratings 80/20 at the row level."""
    return splits.split_at_random(Inputs(spark, data_dir).clean_ratings())


def split_last_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the clean ratings by holding out each user's last movie, ordered by first rating time."""
    return splits.split_last_movie(
        Inputs(spark, data_dir).complete_ratings()
    ).distinct()


SPLIT_LAST_MOVIE_SQL = f"""{SHARED_CTES}
SELECT user_id, movie_id, rating, ts,
       if(dense_rank() OVER (person ORDER BY first_ts DESC, movie_id) = 1 AND count(DISTINCT movie_id) OVER person > 1,
          'test', 'train') AS split
FROM (SELECT *, min(ts) OVER (PARTITION BY user_id, movie_id) AS first_ts FROM clean_ratings)
WINDOW person AS (PARTITION BY user_id)
"""


def dense_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the sparse user and movie ids to consecutive matrix indexes."""
    pairs = Inputs(spark, data_dir).rated_pairs()
    return union_with_label(
        "kind",
        {
            kind: matrix.build_dense_index(pairs, f"{kind}_id")
            for kind in ("user", "movie")
        },
    )


DENSE_ID_INDEX_SQL = f"""{SHARED_CTES}
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx
FROM (SELECT 'user' AS kind, user_id AS id FROM seen UNION SELECT 'movie', movie_id FROM seen)
"""


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse user-movie interaction matrix used to train the implicit model."""
    return matrix.build_interaction_matrix(Inputs(spark, data_dir).clean_ratings())


INTERACTION_MATRIX_SQL = f"""{SHARED_CTES}
SELECT user_id, movie_id, sum(rating) AS weight, count(*) AS rating_count FROM clean_ratings GROUP BY ALL
"""


def global_mean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out typed rating using the mean training rating as a baseline."""
    return baselines.predict_global_mean(
        *splits.get_train_test(split_by_pair(spark, data_dir))
    )


GLOBAL_MEAN_PREDICTIONS_SQL = f"""{SHARED_CTES}
SELECT user_id, movie_id, rating, (SELECT avg(rating) FROM training) AS prediction FROM test
"""


def evaluate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE of the global mean baseline, and save it as a metric."""
    return training.evaluate_baseline(Inputs(spark, data_dir).database())


EVALUATE_BASELINE_SQL = f"""{SHARED_CTES}
SELECT (SELECT count(*) FROM ratings) AS raw_rows, (SELECT count(*) FROM typed) AS typed_rows,
       (SELECT count(*) FROM training) AS train_rows, (SELECT count(*) FROM test) AS test_rows,
       (SELECT avg(rating) FROM training) AS global_mean,
       (SELECT sqrt(avg((rating - (SELECT avg(rating) FROM training)) ** 2)) FROM test) AS rmse
"""


def baseline_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout RMSE of the global, user and movie mean baselines per user segment."""
    return baselines.compute_rmse_by_segment(
        *splits.get_train_test(split_by_pair(spark, data_dir))
    )


BASELINE_ERROR_BY_SEGMENT_SQL = f"""{SHARED_CTES},
predicted AS (
    SELECT *, (SELECT avg(rating) FROM training) AS overall
    FROM test LEFT JOIN ({user_segments_sql("training")}) USING (user_id)
    LEFT JOIN (SELECT movie_id, avg(rating) AS movie_mean FROM training GROUP BY movie_id) USING (movie_id)
)
SELECT coalesce(cluster, -1) AS cluster, count(*) AS test_rows, sqrt(avg((rating - overall) ** 2)) AS global_rmse,
       sqrt(avg((rating - coalesce(avg_rating, overall)) ** 2)) AS user_rmse,
       sqrt(avg((rating - coalesce(movie_mean, overall)) ** 2)) AS movie_rmse
FROM predicted GROUP BY 1
"""


def fit_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out pair's rating from the global mean plus fitted movie and user biases."""
    return baselines.predict_with_offsets(Inputs(spark, data_dir).typed_ratings())


_OFFSET_ITERATIONS = ", ".join(f"""
    movies_{step} AS (
        SELECT movie_id, sum(residual - coalesce(u, 0)) / (count(*) + 10) AS m
        FROM residuals LEFT JOIN users_{step - 1} USING (user_id) GROUP BY movie_id
    ),
    users_{step} AS (
        SELECT user_id, sum(residual - m) / (count(*) + 10) AS u
        FROM residuals JOIN movies_{step} USING (movie_id) GROUP BY user_id
    )
    """ for step in range(1, 6))

FIT_BIAS_BASELINE_SQL = f"""{SHARED_CTES},
residuals AS (SELECT *, rating - avg(rating) OVER () AS residual FROM training),
users_0 AS (SELECT DISTINCT user_id, 0 AS u FROM training),
{_OFFSET_ITERATIONS}
SELECT user_id, movie_id, count(*) AS test_rows,
       (SELECT avg(rating) FROM training) + coalesce(max(m), 0) + coalesce(max(u), 0) AS prediction
FROM test LEFT JOIN movies_5 USING (movie_id) LEFT JOIN users_5 USING (user_id) GROUP BY user_id, movie_id
"""


def predict_cold_start_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of users, and predict their ratings as if they had no history."""
    inputs = Inputs(spark, data_dir)
    train, test = splits.get_train_test(
        splits.split_by_key(inputs.clean_ratings(), ["user_id"])
    )
    return cold_start.predict_for_new_users(
        train, test, inputs.read("users"), inputs.clean_movies()
    )


def train_explicit_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train explicit ALS on an 80/20 split of the clean ratings and predict both sets, dropping cold-start rows."""
    return evaluation.predict_train_and_test(
        splits.split_by_key(Inputs(spark, data_dir).clean_ratings())
    )


def tune_explicit_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout RMSE of six explicit ALS configurations with the baseline, and save the best model."""
    return training.tune_explicit(
        Database.scratch(spark), Inputs(spark, data_dir).clean_ratings()
    )


def fit_implicit_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train implicit ALS, and return the saved user and movie factors."""
    database = Database.scratch(spark)
    training.train_implicit(database, Inputs(spark, data_dir).clean_ratings())
    return database.read(training.IMPLICIT_MODEL)


def evaluate_implicit_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five implicit ALS recommendations, flagging hits in the user's holdout set."""
    return training.evaluate_implicit(
        Database.scratch(spark), Inputs(spark, data_dir).clean_ratings()
    )


def warm_start_implicit_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start implicit ALS from the stored user factors, and report loss and penalty over five iterations."""
    inputs = Inputs(spark, data_dir)
    database = Database.scratch(spark, run_id="warm_start")
    return training.resume_implicit_training(
        database, inputs.clean_ratings(), inputs.stored_model().users
    )
