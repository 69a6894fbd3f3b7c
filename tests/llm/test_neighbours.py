import math

import numpy as np
import pytest

from reelwise.llm import queries
from reelwise.llm.corpus import read_table
from reelwise.llm.neighbours import PRUNING_FACTOR, VectorIndex
from reelwise.llm.vantage_tree import TreeSearch, VantageTree
from tests.llm.support import with_clashing_columns
from tests.support import make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(rows, query_ids, k):
    vectors = {
        vec_id: np.array(vector, np.float32).astype(float) for vec_id, vector in rows
    }
    for query_id in sorted(query_ids):
        normalized_query = vectors[query_id] / np.linalg.norm(vectors[query_id])
        cosines = {
            vec_id: normalized_query @ vector / np.linalg.norm(vector)
            for vec_id, vector in vectors.items()
        }
        nearest = sorted(
            cosines.keys() - {query_id}, key=lambda vec_id: (-cosines[vec_id], vec_id)
        )[:k]
        for rank, vec_id in enumerate(nearest, start=1):
            yield query_id, rank, vec_id, pytest.approx(cosines[vec_id], abs=1e-14)


def test_pruning_factor_one_is_exact_across_shards_and_ties(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 5)) * rng.uniform(0.01, 100, (600, 1))
    vectors[::3] = vectors[0]
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, rows := list(enumerate(vectors.tolist()))
    )
    index = VectorIndex.build(vectors_df, shard_rows=200, leaf_rows=3)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    assert collect_sorted_rows(index.search(queries_df, 5, factor=1)) == list(
        brute_force_neighbours(rows, range(0, 600, 10), 5)
    )
    assert 0.3 < index.recall(queries_df, 5, factor=50) < 1


def test_larger_pruning_factor_reduces_comparisons_within_approximation_bound():
    vectors = np.random.default_rng(2).normal(size=(8_000, 8))
    ids = np.arange(8_000)
    tree = VantageTree.build(ids, vectors, 16)
    exhaustive, exact, approximate = (
        TreeSearch(tree, ids[:200], vectors[:200], 5, factor)
        for factor in (0, 1, PRUNING_FACTOR)
    )
    assert (
        exhaustive.comparisons
        == 200 * 8_000
        > 2 * exact.comparisons
        > 4 * approximate.comparisons
    )
    assert (exact.ids == exhaustive.ids).all() and (
        1 - approximate.scores <= PRUNING_FACTOR**2 * (1 - exact.scores)
    ).all()
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact.ids, approximate.ids)
            ]
        )
        >= 0.9
    )


def test_search_handles_invalid_vectors_mixed_dimensions_duplicates_and_empty_tables(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [-3.0, 0.0]), (3, [1.0])]
    rows = [*enumerate(invalid_vectors, 10), (None, [1.0, 0.0]), *valid_rows]
    vectors_df = with_clashing_columns(make_df(spark, VECTORS_SCHEMA, rows))
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert collect_sorted_rows(VectorIndex.build(vectors_df).search(vectors_df, 5)) == [
        (1, 1, 2, -1.0),
        (2, 1, 1, -1.0),
        (2, 2, 1, -1.0),
    ]
    assert (
        VectorIndex.build(empty_df).search(vectors_df, 5).isEmpty()
        and VectorIndex.build(vectors_df).search(empty_df, 5).isEmpty()
    )


def test_nearest_vectors_query_meets_recall_threshold(spark, medium_sample):
    rows = (
        read_table(spark, medium_sample, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = {
        (row[0], row[2])
        for row in brute_force_neighbours(
            rows, [row.vec_id for row in rows if row.vec_id % 50 == 0], 5
        )
    }
    actual = [
        (row.query_id, row.vec_id)
        for row in queries.nearest_vectors(spark, medium_sample).collect()
    ]
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)
