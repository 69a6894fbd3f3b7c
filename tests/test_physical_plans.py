"""Check physical plans for regressions that would hurt performance on large tables."""

import re

import numpy as np

from reelwise.models.baselines import evaluate_global_mean
from reelwise.operators.cleaning import parse_typed_ratings
from reelwise.plans import quality, recommendations
from reelwise.plans.inputs import Inputs
from reelwise.schemas import RATING_COLUMNS
from reelwise.scratch import materialize_as_parquet
from reelwise.sources.delimited import parse_text_columns
from tests.support import physical_plan


def test_baseline_uses_one_column_pruned_scan_without_hash_partitioning(
    spark, small_sample
):
    plan = physical_plan(
        evaluate_global_mean(Inputs(spark, small_sample).read("ratings"))
    )
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<user_id:bigint,movie_id:bigint,rating:double>"
    ]
    assert "hashpartitioning" not in plan


def test_profiling_scans_each_table_once(spark, small_sample):
    assert (
        physical_plan(quality.profile_raw_tables(spark, small_sample)).count("FileScan")
        == 3
    )


def test_preview_filters_by_timestamp_before_shuffle(spark, small_sample):
    plan = physical_plan(quality.preview_ratings(spark, small_sample))
    assert re.search(r"Filter .*ts#\d+L >= \d+", plan.split("Exchange")[-1])


def test_line_is_split_once_regardless_of_downstream_filters(spark, small_sample):
    raw_ratings = parse_text_columns(
        Inputs(spark, small_sample).read("rating_lines"), RATING_COLUMNS
    )
    assert physical_plan(parse_typed_ratings(raw_ratings)).count("split(") == 1


def test_top_n_skips_reranking_for_single_block_catalog(spark, small_sample):
    assert "Window" not in physical_plan(
        recommendations.top_n_unseen(spark, small_sample)
    )
