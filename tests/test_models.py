"""Test factor models against dense NumPy implementations, and evaluate all models on held-out ratings."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.functions.numbers import rmse
from reelwise.jobs import tables
from reelwise.models import cold_start
from reelwise.models.evaluation import predict_train_and_test
from reelwise.operators import splits
from reelwise.operators.cleaning import clean_ratings
from reelwise.operators.matrix import build_interaction_matrix
from reelwise.plans import files, models, recommendations
from reelwise.plans.inputs import Inputs
from reelwise.plans.registry import QUERIES
from reelwise.scratch import materialize
from tests import brute_force
from tests.brute_force import (
    implicit_half_step,
    implicit_loss,
    transpose_weights,
    collect_vectors,
    collect_weights,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_explicit_als_beats_mean_baseline_on_held_out_pairs(spark, medium_sample):
    predictions = models.train_explicit_als(spark, medium_sample).toArrow().to_pandas()
    ratings = (
        splits.split_by_key(Inputs(spark, medium_sample).clean_ratings())
        .toArrow()
        .to_pandas()
    )
    training = ratings[ratings.split == "train"]
    assert (
        len(predictions)
        == (
            ratings.user_id.isin(training.user_id)
            & ratings.movie_id.isin(training.movie_id)
        ).sum()
    )
    for split, max_error_ratio in (("train", 0.75), ("test", 0.95)):
        subset = predictions[predictions.split == split]
        assert np.linalg.norm(
            subset.rating - subset.prediction
        ) < max_error_ratio * np.linalg.norm(subset.rating - training.rating.mean())


def test_stored_implicit_factors_beat_zero_vector_baseline(spark, small_sample):
    vectors = models.fit_implicit_als(spark, small_sample)
    user_factors, movie_factors = (
        collect_vectors(vectors.where(F.col("kind") == kind).drop("kind"))
        for kind in ("user", "movie")
    )
    weights = collect_weights(models.interaction_matrix(spark, small_sample))
    assert (set(user_factors), set(movie_factors)) == tuple(
        map(set, zip(*weights, strict=True))
    )
    assert {
        len(vector) for vector in [*user_factors.values(), *movie_factors.values()]
    } == {50}
    assert implicit_loss(weights, user_factors, movie_factors) <= 0.55 * sum(
        1 + weight for weight in weights.values() if weight > 0
    )


def test_full_pipeline_recommends_a_movie_to_every_rater(spark, small_sample):
    recs = files.files_to_dashboard(spark, small_sample)
    ratings = clean_ratings(files.scan_ratings_file(spark, small_sample))
    assert_same_rows(
        recs.select("user_id", F.col("rating_count").alias("count")),
        ratings.groupBy("user_id").count(),
    )
    assert recs.join(ratings, ["user_id", "movie_id"]).isEmpty()
    rater_counts = ratings.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("raters")
    )
    rec_stats = (
        recs.join(rater_counts, "movie_id").agg(F.count("*"), F.avg("raters")).first()
    )
    assert (
        rec_stats[0] == recs.count()
        and rec_stats[1] > 2 * rater_counts.agg(F.avg("raters")).first()[0]
    )


def brute_force_warm_start(inputs, iterations):
    user_factors = collect_vectors(inputs.stored_model().users)
    all_weights = collect_weights(build_interaction_matrix(inputs.clean_ratings()))
    weights = {
        pair: weight for pair, weight in all_weights.items() if pair[0] in user_factors
    }
    user_factors, loss_history = {user: user_factors[user] for user, _ in weights}, []
    for iteration in range(1, iterations + 1):
        movie_factors = implicit_half_step(transpose_weights(weights), user_factors)
        user_factors = implicit_half_step(weights, movie_factors)
        penalty = (
            0.1 * np.square([*user_factors.values(), *movie_factors.values()]).sum()
        )
        loss_history.append(
            (iteration, implicit_loss(weights, user_factors, movie_factors), penalty)
        )
    return loss_history, user_factors, movie_factors


def test_warm_start_matches_brute_force(spark, small_sample):
    expected, _, _ = brute_force_warm_start(Inputs(spark, small_sample), 5)
    np.testing.assert_allclose(
        collect_sorted_rows(models.warm_start_implicit_als(spark, small_sample)),
        expected,
        rtol=1e-8,
    )


def check_fold_in(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    user_factors = collect_vectors(inputs.stored_model().users)
    movie_factors = collect_vectors(inputs.stored_model().movies)
    weights = collect_weights(
        build_interaction_matrix(clean_ratings(inputs.read("rating_feed")))
    )
    new_user_factors = implicit_half_step(
        {pair: w for pair, w in weights.items() if pair[0] not in user_factors},
        movie_factors,
    )
    assert new_user_factors
    expected = brute_force.top_n_items(
        new_user_factors, movie_factors, weights, places=9
    )
    brute_force.assert_same_matches(
        recommendations.fold_in_new_users(spark, data_dir), expected
    )


def test_fold_in_matches_brute_force(spark, small_sample):
    check_fold_in(spark, small_sample)


def test_cold_start_predictions_beat_mean_baseline(spark, medium_sample):
    training, held_out = splits.get_train_test(
        splits.split_by_key(Inputs(spark, medium_sample).clean_ratings(), ["user_id"])
    )
    predictions = models.predict_cold_start_ratings(spark, medium_sample)
    assert_same_rows(predictions.drop("prediction"), held_out)
    model_rmse, baseline_rmse = predictions.agg(
        rmse(), rmse(F.lit(training.agg(F.avg("rating")).first()[0]))
    ).first()
    assert model_rmse <= 0.95 * baseline_rmse


@pytest.mark.parametrize("training_filter", ["user_id > 10", "rating = 10", "false"])
def test_cold_start_predicts_every_row_within_rating_range(
    spark, awkward_export, training_filter
):
    inputs = Inputs(spark, awkward_export)
    ratings = inputs.clean_ratings()
    training = ratings.where(training_filter)
    predictions = cold_start.predict_for_new_users(
        training, ratings, inputs.read("users"), inputs.clean_movies()
    )
    assert_same_rows(
        predictions.where("prediction BETWEEN 1 AND 5").drop("prediction"), ratings
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not query.sql]
)
def test_empty_input_returns_no_rows_or_fixed_metric_rows(spark, empty_export, name):
    fixed_row_counts = {"tune_explicit_als": 6, "warm_start_implicit_als": 5}
    assert len(
        QUERIES[name].run(spark, empty_export).collect()
    ) == fixed_row_counts.get(name, 0)
