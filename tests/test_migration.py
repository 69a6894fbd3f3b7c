"""Test that migration reconciliation keeps task sizes bounded and reports exact metrics for any table size."""

import pytest
from pyspark.sql import functions as F

from reelwise.jobs import migration
from reelwise.operators import spreading
from reelwise.plans import databases
from reelwise.storage.database import Database
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    run_duckdb_sql,
    stages_run,
)


@pytest.fixture(params=[2**20, 12], ids=["few_values", "many_values"])
def at_any_task_size(request, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", request.param)


@pytest.fixture
def odd_rows(spark):
    """Return 30 distinct rows, 10 identical rows containing NaN and 10 all-null rows."""
    number_expr = "CASE WHEN id = 1 THEN double('-0.0') WHEN id < 30 THEN double(id) WHEN id < 40 THEN double('NaN') END"
    return spark.range(50).selectExpr(
        f"{number_expr} AS sign",
        f"if(id < 40, array({number_expr}, NULL), NULL) AS place",
        "CASE WHEN id < 30 THEN repeat(' ', int(id)) WHEN id < 40 THEN '' END AS `a.b`",
    )


def count_differences(left, right):
    return (
        left.sparkSession.range(1)
        .select(migration.count_mismatched_rows(left, right))
        .first()[0]
    )


def test_task_count_scales_with_cardinality_and_hot_keys_are_preaggregated(
    spark, database, monkeypatch
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 100)
    database.write(
        "numbers", spark.range(3_000).selectExpr("least(id, 2000) AS id", "7 AS kind")
    )
    report = migration.migrate(database, Database.scratch(spark, table_format="orc"))
    assert "Aggregate" not in physical_plan(report).split("Exchange")[-1]
    with stages_run(spark) as stages:
        assert [row[4:] for row in collect_sorted_rows(report)] == [
            (3_000, 0, 2_001, 0),
            (3_000, 0, 1, 0),
        ]
    largest_shuffles = sorted(
        (stage.shuffleReadRecords(), stage.numCompleteTasks()) for stage in stages
    )[-2:]
    # The 1,000 duplicates of the hot key add only one shuffle record per task that reads them.
    assert [num_rows for num_rows, _ in largest_shuffles] == pytest.approx(
        [2_000, 4_000], rel=0.1
    )
    assert all(num_rows / num_tasks <= 100 for num_rows, num_tasks in largest_shuffles)


def test_metrics_handle_nulls_nan_signed_zeros_arrays_and_duplicates(
    spark, database, odd_rows, at_any_task_size
):
    database.write("odd", odd_rows)
    database.write("empty", odd_rows.select("sign").limit(0))
    assert collect_sorted_rows(
        migration.migrate(database, Database.scratch(spark))
    ) == [
        ("empty", "sign", 1, "parquet", 0, 0, 0, 0),
        ("odd", "a.b", 3, "parquet", 50, 10, 30, 0),
        ("odd", "place", 2, "parquet", 50, 10, 30, 0),
        ("odd", "sign", 1, "parquet", 50, 10, 30, 0),
    ]


def test_mismatch_count_includes_missing_extra_and_changed_rows(
    odd_rows, at_any_task_size
):
    with_negated_zeros = odd_rows.withColumn(
        "sign", F.expr("if(sign = 0, -sign, sign)")
    )
    with_changed_row = odd_rows.withColumn(
        "place", F.expr("if(sign = 5, reverse(place), place)")
    )
    with_missing_rows = odd_rows.filter("sign IS NOT NULL")
    with_extra_rows = odd_rows.union(odd_rows.filter("sign = 5 OR isnan(sign)"))
    assert [
        count_differences(odd_rows, target)
        for target in (
            with_negated_zeros,
            with_changed_row,
            with_missing_rows,
            with_extra_rows,
        )
    ] == [0, 2, 10, 11]


def test_maps_and_collated_strings_compare_by_value(spark, database, at_any_task_size):
    text_expr = "concat(if(id < 20, 'a', 'A'), id % 20) COLLATE UTF8_LCASE AS text"
    database.write(
        "tagged",
        spark.range(40).selectExpr("id", "map('size', id % 8) AS tags", text_expr),
    )
    report = collect_sorted_rows(migration.migrate(database, Database.scratch(spark)))
    assert [row[4:] for row in report] == [
        (40, 0, 40, 0),
        (40, 0, 8, 0),
        (40, 0, 20, 0),
    ]


def test_edge_case_export_is_reconciled_with_small_tasks(
    spark, awkward_export, monkeypatch
):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 40)
    expected = run_duckdb_sql(databases.MIGRATE_DATABASE_SQL, awkward_export)
    assert_same_rows(databases.migrate_database(spark, awkward_export), expected)
