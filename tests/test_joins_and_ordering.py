"""Test that skew-resistant operators match their naive equivalents and distribute hot keys."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from reelwise.functions.numbers import floor_div, power_of_two_floor
from reelwise.operators.ordering import top_per_group
from reelwise.operators.tiles import TILE_COLUMN, TileGrid
from tests.awkward import LARGEST, SMALLEST
from tests.support import assert_same_rows, make_df, physical_plan, collect_sorted_rows


def make_skewed_facts(spark, num_rows):
    """Build a fact table where one third of the rows have key 7 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, num_rows, 1, 8).select(
        key.alias("key"), F.col("id").alias("fact")
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    plan = physical_plan(
        top_per_group(make_skewed_facts(spark, 90), ["key"], ["fact"], 2)
    )
    assert plan.index("Exchange") < plan.index("Partial")


def test_cell_is_colocated_with_its_row_and_column_in_exactly_one_tile(spark):
    grid, ids = TileGrid(3, 4), spark.range(40)
    cells = grid.place_cells(
        ids.select(F.lit(5).cast("bigint").alias("r"), F.col("id").alias("c")), "r", "c"
    )
    rows = grid.place_rows(ids.toDF("r"), "r")
    columns = grid.place_columns(ids.toDF("c"), "c")
    assert_same_rows(rows.filter("r = 5").join(columns, TILE_COLUMN), cells)
    assert cells.select(TILE_COLUMN).distinct().count() == 4


def test_integer_arithmetic_is_exact_across_int64_range(spark):
    values = [
        SMALLEST,
        -86_401,
        -86_400,
        -1,
        0,
        1,
        2,
        3,
        2**53 - 1,
        2**53 + 1,
        2**62 - 1,
        LARGEST,
    ]
    numbers = make_df(spark, "value bigint", zip(values))
    value = F.col("value")
    results = numbers.select(value, floor_div(value, 86_400), power_of_two_floor(value))
    assert collect_sorted_rows(results) == [
        (v, v // 86_400, 1 << (v.bit_length() - 1) if v > 0 else 0) for v in values
    ]
