"""Test that sketches, random splits, k-means and approximate search stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelwise.models.clustering import kmeans_segments
from reelwise.operators import scoring, splits
from reelwise.plans import models, recommendations, reports, segments
from reelwise.plans.inputs import Inputs
from reelwise.plans.shared_sql import RATING_NOT_NAN, TS_IN_RANGE, utc_date_sql
from tests import brute_force
from tests.support import assert_same_rows, make_df, run_duckdb_sql

EXACT_CARDINALITIES_SQL = f"""
SELECT period, count(*) AS row_count, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
FROM (SELECT *, ({utc_date_sql("ts")})::VARCHAR AS day, unnest([day[:7], day[:4], 'all']) AS period
      FROM (FROM ratings WHERE COLUMNS(*) IS NOT NULL AND {RATING_NOT_NAN} AND {TS_IN_RANGE}))
GROUP BY period ORDER BY period
"""


@pytest.fixture(params=["medium_sample", "awkward_export", "empty_export"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_cardinalities_are_within_five_percent(spark, data_dir):
    estimates = (
        reports.approx_rating_cardinalities(spark, data_dir).orderBy("period").collect()
    )
    for estimate, exact in zip(
        estimates,
        run_duckdb_sql(EXACT_CARDINALITIES_SQL, data_dir).to_pylist(),
        strict=True,
    ):
        assert (estimate.period, estimate.row_count) == (
            exact["period"],
            exact["row_count"],
        )
        assert (estimate.approx_users, estimate.approx_movies) == pytest.approx(
            (exact["users"], exact["movies"]), 0.05
        )


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    users = run_duckdb_sql(segments.SEGMENT_USERS_SQL, data_dir)
    estimates = segments.approx_activity_quantiles(spark, data_dir).collect()
    assert len(estimates) == (14 if len(users) else 0)
    for feature, percentile, value in estimates:
        values = users[feature].to_numpy()
        min_rank = (values < value).sum() + 1
        max_rank = (values <= value).sum()
        tolerance = 0.001 * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= len(values) * percentile / 100
            <= max_rank + tolerance
        )


def test_random_split_is_unbiased_and_independent_of_partitioning(spark, medium_sample):
    ratings = Inputs(spark, medium_sample).clean_ratings()
    split_df = models.split_at_random(spark, medium_sample)
    assert_same_rows(split_df.drop("split"), ratings)
    assert_same_rows(split_df, splits.split_at_random(ratings.repartition(3)))
    assert not splits.split_at_random(ratings, seed=1).exceptAll(split_df).isEmpty()

    rows = split_df.toArrow().to_pandas()
    for group in [
        rows,
        rows[rows.user_id == rows.user_id.mode()[0]],
        *[rating_group for _, rating_group in rows.groupby("rating")],
    ]:
        assert abs(
            (group.split == "train").sum() - 0.8 * len(group)
        ) <= 1 + 2 * math.sqrt(len(group))


@pytest.mark.parametrize("export", ["small_sample", "medium_sample", "awkward_export"])
def test_kmeans_converges_to_tight_clusters(spark, request, export):
    users = (
        segments.kmeans_user_segments(spark, request.getfixturevalue(export))
        .toArrow()
        .to_pandas()
    )
    features = users[["avg_rating", "rating_count"]]
    points = (features - features.mean()) / features.std()
    squared_distances = np.square(
        points.to_numpy()[:, None] - points.groupby(users.cluster).mean().to_numpy()
    ).sum(axis=2)
    assert set(users.cluster) == {0, 1, 2}
    assert (squared_distances.argmin(axis=1) == users.cluster).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum() <= 0.7 * np.square(points.to_numpy()).sum()
    )


@pytest.mark.parametrize("distinct_points", [0, 1, 2, 3])
def test_kmeans_finds_one_cluster_per_distinct_point(spark, distinct_points):
    rows = [
        (100 * point + copy_index, 4.0, 1_000**point)
        for point in range(distinct_points)
        for copy_index in range(9**point)
    ]
    clustered_df = kmeans_segments(
        make_df(spark, "user_id bigint, avg_rating double, rating_count bigint", rows)
    )
    assert tuple(
        clustered_df.agg(F.count("*"), F.count_distinct("cluster")).first()
    ) == (len(rows), distinct_points)


def assert_approx_top_n(actual, queries, items, excluded_pairs, recall):
    """Assert that top-N lists are complete, hold distinct eligible items ranked by exact score, and meet `recall`."""
    columns = ["query", "rank", "item", "score"]
    actual = (
        actual.toDF(*columns)
        .toArrow()
        .to_pandas()
        .sort_values(["query", "rank"], ignore_index=True)
    )
    exact = pd.DataFrame(
        brute_force.top_n_items(queries, items, excluded_pairs), columns=columns
    )
    assert (
        actual[["query", "rank"]].to_numpy().tolist()
        == exact[["query", "rank"]].to_numpy().tolist()
    )
    pairs = list(zip(actual["query"], actual["item"], strict=True))
    assert len(set(pairs) - excluded_pairs) == len(pairs)
    np.testing.assert_allclose(
        actual.score,
        [queries[query] @ items[item] for query, item in pairs],
        atol=1e-12,
    )
    assert not (actual.groupby("query").score.diff() > 0).any()
    assert (
        actual.score >= exact.groupby("query").score.transform("min") - 1e-9
    ).sum() >= recall * len(actual)


def check_unseen_movies(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    model = inputs.stored_model()
    seen_pairs = set(map(tuple, inputs.rated_pairs().collect()))
    user_vectors = brute_force.collect_vectors(model.users)
    movie_vectors = brute_force.collect_vectors(model.movies)
    assert_approx_top_n(
        recommendations.approx_top_n_unseen(spark, data_dir),
        user_vectors,
        movie_vectors,
        seen_pairs,
        recall=0.9,
    )


def check_similar_users(actual, factors):
    user_vectors = brute_force.normalize_vectors(brute_force.collect_vectors(factors))
    assert_approx_top_n(
        actual,
        user_vectors,
        user_vectors,
        {(user, user) for user in user_vectors},
        recall=0.85,
    )


def test_approx_top_n_unseen_meets_recall_target(spark, data_dir):
    check_unseen_movies(spark, data_dir)


def test_approx_similar_users_meets_recall_target(spark, data_dir):
    factors = Inputs(spark, data_dir).stored_model().users
    check_similar_users(recommendations.approx_similar_users(spark, data_dir), factors)


@pytest.mark.parametrize(("dimensions", "probes"), [(3, 3), (50, 24)])
def test_recall_target_is_met_when_probes_scale_with_dimensions(
    spark, dimensions, probes
):
    vectors = np.random.default_rng(1).normal(size=(1_500, dimensions))
    vectors[::3] = vectors[0]
    factors = make_df(spark, "user_factors", enumerate(vectors.tolist()))
    check_similar_users(scoring.approx_similar_users(factors, probes=probes), factors)


def test_index_centroids_equal_cell_means(spark, small_sample):
    movies = Inputs(spark, small_sample).stored_model().movies
    index = scoring.build_movie_index(movies)
    items = index.items.toArrow().to_pandas()
    assert len(items) == movies.count() and items.cell.nunique() == pytest.approx(
        math.sqrt(len(items)), abs=3
    )
    cell_means = {
        cell: np.mean(rows.features.tolist(), axis=0, dtype=float)
        for cell, rows in items.groupby("cell")
    }
    brute_force.assert_same_vectors(index.centres, cell_means)


def test_kmeans_assigns_null_cluster_for_infinite_average_rating(spark):
    rows = [(1, 1.0, 1), (2, 5.0, 9), (3, math.inf, 1)]
    users = make_df(
        spark, "user_id bigint, avg_rating double, rating_count bigint", rows
    )
    assert [
        row.user_id for row in kmeans_segments(users).collect() if row.cluster is None
    ] == [3]
