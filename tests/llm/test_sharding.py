import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelwise.llm import queries
from reelwise.llm.sharding import Permutation, assign_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import make_df, physical_plan, collect_sorted_rows


def assert_contiguous_positions(rows, num_shards):
    assert sorted(row.slot * num_shards + row.shard for row in rows) == list(
        range(len(rows))
    )


@pytest.mark.parametrize("size", [1, 2, 3, 5, 17, 91, 1_025])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = Permutation(size, seed=size)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.position_of(F.col("id"))
    )
    rows = permuted_df.withColumn(
        "back", permutation.number_at(F.col("position"))
    ).collect()
    assert sorted(row.position for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_large_permutation_maps_consecutive_ids_to_uncorrelated_positions(spark):
    permutation = Permutation(10**10 + 7)
    permuted_df = spark.range(4_000).withColumn(
        "position", permutation.position_of(F.col("id"))
    )
    ids, positions, restored_ids = np.array(
        collect_sorted_rows(
            permuted_df.withColumn("back", permutation.number_at(F.col("position")))
        )
    ).T
    assert (restored_ids == ids).all() and abs(
        np.corrcoef(positions[1:], positions[:-1])[0, 1]
    ) < 0.05
    assert np.histogram(positions, 10, (0, permutation.size))[0].min() > 330


def test_handles_nulls_duplicates_and_clashing_columns(spark):
    rows = [(None, text, "old") for text in EDGE_CASE_TEXTS] + [(1, "same", "old")] * 20
    docs = with_clashing_columns(
        make_df(spark, "doc_id bigint, text string, shard string", rows)
    )
    sharded_rows = assign_shards(
        docs.withColumn("tags", F.create_map(F.lit(1), F.lit(2))), 3
    ).collect()
    assert len(sharded_rows) == len(rows)
    assert_contiguous_positions(sharded_rows, 3)
    assert_clashing_columns_preserved(sharded_rows)
    assert assign_shards(documents(spark, []), 3).isEmpty()


def test_query_balances_shards_without_python_udfs(spark, small_sample):
    result = queries.shuffled_shards(spark, small_sample)
    assert not re.search("Python|Arrow|Pandas|SinglePartition", physical_plan(result))
    assert Counter(row.shard for row in result.collect()) == dict.fromkeys(range(8), 25)
