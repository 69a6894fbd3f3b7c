"""Dense NumPy reference implementations of the distributed algorithms, for small inputs."""

from collections.abc import Collection

import numpy as np
from pyspark.sql import DataFrame

Vectors = dict[int, np.ndarray]
Weights = dict[tuple[int, int], float]


def collect_vectors(factors: DataFrame) -> Vectors:
    """Collect a factor table into a dict of feature vectors, ordered by id."""
    return {row[0]: np.array(row.features) for row in sorted(factors.collect())}


def collect_weights(interactions: DataFrame) -> Weights:
    """Collect interaction weights into a dict keyed by (user, movie)."""
    return {(row.user_id, row.movie_id): row.weight for row in interactions.collect()}


def transpose_weights(weights: Weights) -> Weights:
    """Return the weights keyed by (movie, user)."""
    return {(column, row): weight for (row, column), weight in weights.items()}


def normalize_vectors(vectors: Vectors) -> Vectors:
    """Scale vectors to unit length, dropping zero vectors."""
    return {
        key: vector / np.linalg.norm(vector)
        for key, vector in vectors.items()
        if vector.any()
    }


def top_n_items(
    queries: Vectors,
    items: Vectors,
    excluded: Collection[tuple[int, int]],
    n: int = 5,
    places: int | None = None,
) -> list[tuple]:
    """Score every pair and return each query's top `n` non-excluded items as (query, rank, item, score)."""
    item_ids = np.array(list(items))
    matrix = np.array(list(items.values()))
    rows = []
    for query_id, vector in sorted(queries.items()):
        scores = (matrix * vector).sum(axis=1)
        ranking_scores = scores if places is None else scores.round(places)
        ranked = (
            i
            for i in np.lexsort((item_ids, -ranking_scores))
            if (query_id, item_ids[i]) not in excluded
        )
        rows += [
            (query_id, rank, item_ids[i], scores[i])
            for rank, i in zip(range(1, n + 1), ranked, strict=False)
        ]
    return rows


def implicit_half_step(
    weights: Weights,
    fixed_factors: Vectors,
    ridge: float = 0.1,
    ridge_per_positive: float = 0.0,
) -> Vectors:
    """Solve dense weighted least squares for each row that has an interaction with one of the fixed factors."""
    matrix = np.array(list(fixed_factors.values()))
    solved_factors = {}
    for row in sorted({row for row, column in weights if column in fixed_factors}):
        row_weights = np.array(
            [weights.get((row, column), 0.0) for column in fixed_factors]
        )
        sqrt_confidence = np.sqrt(1 + np.abs(row_weights))
        penalty = np.sqrt(ridge + ridge_per_positive * (row_weights > 0).sum())
        design = np.vstack(
            [matrix * sqrt_confidence[:, None], penalty * np.eye(matrix.shape[1])]
        )
        solved_factors[row] = np.linalg.lstsq(
            design,
            np.append(sqrt_confidence * (row_weights > 0), np.zeros(matrix.shape[1])),
        )[0]
    return solved_factors


def implicit_loss(weights: Weights, users: Vectors, movies: Vectors) -> float:
    """Compute the confidence-weighted squared error over all (user, movie) pairs."""
    dense_weights = np.array(
        [[weights.get((user, movie), 0.0) for movie in movies] for user in users]
    )
    scores = np.array(list(users.values())) @ np.array(list(movies.values())).T
    return float(
        ((1 + np.abs(dense_weights)) * ((dense_weights > 0) - scores) ** 2).sum()
    )


def assert_same_matches(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that the (query, rank, item) triples match and the scores are approximately equal."""
    rows = sorted(map(tuple, actual.collect()))
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3] for row in rows], [row[3] for row in expected], atol=1e-6
    )


def assert_same_vectors(
    actual: DataFrame, expected: Vectors, tolerance: float = 1e-8
) -> None:
    """Assert that the ids match and the vectors are approximately equal."""
    vectors = collect_vectors(actual)
    assert list(vectors) == list(expected)
    np.testing.assert_allclose(
        list(vectors.values()), list(expected.values()), atol=tolerance
    )
