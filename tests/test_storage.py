"""Test that tables stay consistent after failed, partial and retried writes."""

import math
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelwise import scratch
from reelwise.cli import main
from reelwise.jobs import migration
from reelwise.jobs.tables import GOLD
from reelwise.operators.cleaning import clean_ratings
from reelwise.storage.batches import LogTable
from reelwise.storage.database import Database, MissingTableError
from tests import awkward
from tests.support import make_df, reopen_database, collect_sorted_rows


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_self_overwrite_replaces_data_and_schema(spark, database):
    original = database.write("numbers", spark.range(3))
    database.write(
        "numbers", original.select((F.col("id") * 2).cast("string").alias("text"))
    )
    stored = spark.table(database.qualified("numbers"))
    assert (stored.columns, collect_sorted_rows(stored)) == (
        ["text"],
        [("0",), ("2",), ("4",)],
    )
    assert [
        local_path(folder).name for folder in database.expired_folders("numbers")
    ] == ["000001"]


def test_failed_write_leaves_previous_version_readable(spark, database):
    database.write("numbers", spark.range(2), tag="old")
    failing_df = spark.range(9).select(
        F.when(F.col("id") < 8, F.col("id"))
        .otherwise(F.raise_error("boom"))
        .alias("id")
    )
    with pytest.raises(Exception, match="boom"):
        database.write("numbers", failing_df, tag="new")
    assert collect_sorted_rows(spark.table(database.qualified("numbers"))) == [
        (0,),
        (1,),
    ]

    database = reopen_database(database)
    assert (collect_sorted_rows(database.read("numbers")), database.tag("numbers")) == (
        [(0,), (1,)],
        "old",
    )
    assert database.write("numbers", spark.range(5)).count() == 5


def test_reader_sees_version_committed_by_another_writer(spark, database):
    reader = Database(spark, database.name, database.location)
    for size in (2, 3):
        database.write("numbers", spark.range(size))
        assert reader.read("numbers").count() == size


def test_read_accepts_unqualified_and_qualified_names_and_rejects_invalid_ones(
    spark, database
):
    database.write("numbers", spark.range(2))
    for name in (
        "numbers",
        f"{database.name}.numbers",
        f"spark_catalog.{database.name}.numbers",
    ):
        assert database.read(name).count() == 2
    for name in ("other.numbers", "numbers; DROP TABLE x", "../numbers"):
        with pytest.raises(ValueError):
            database.read(name)


def test_location_may_contain_spaces_and_quotes(spark, tmp_path):
    database = Database(spark, "quoted_location", str(tmp_path / "it's a folder"))
    for size in (2, 3):
        assert database.write("numbers", spark.range(size)).count() == size


def test_drop_persists_after_reopen_and_keeps_data_files(spark, database):
    files = database.write("numbers", spark.range(2)).inputFiles()
    for _ in range(2):
        database.drop("numbers")
    assert not spark.catalog.tableExists(database.qualified("numbers"))
    with pytest.raises(MissingTableError):
        reopen_database(database).read("numbers")
    assert all(local_path(file).exists() for file in files)


def test_managed_table_can_be_read_but_not_dropped_or_overwritten(spark, database):
    spark.range(2).write.saveAsTable(database.qualified("numbers"))
    with pytest.raises(ValueError, match="managed table"):
        database.drop("numbers")
    with pytest.raises(ValueError, match="managed table"):
        database.write("numbers", spark.range(5))
    assert database.read("numbers").count() == 2


@pytest.mark.parametrize(
    ("first_run", "second_run", "size"), [("a", "a", 1), ("a", "b", 2), (None, None, 2)]
)
def test_table_is_built_once_per_run_id(spark, database, first_run, second_run, size):
    first_db, second_db = (
        Database(spark, database.name, database.location, run_id)
        for run_id in (first_run, second_run)
    )
    first_db.build("numbers", spark.range, 1)
    assert second_db.build("numbers", spark.range, 2).count() == size


@pytest.mark.parametrize("keys", [[], ["id"]])
def test_log_append_retry_completes_partially_written_batch(spark, database, keys):
    rows = [(1, "a"), (2, None), (3, "c")] + ([] if keys else [(1, "a")])
    log = LogTable(database, "log", "id int, value string", keys)
    for batch_id, batch_rows in ((0, rows[:2]), (0, rows), (0, rows), (1, rows[:1])):
        log.append(batch_id, make_df(spark, "id int, value string", batch_rows))
    assert collect_sorted_rows(log.read()) == sorted(rows + rows[:1])


def test_append_ignores_uncommitted_task_files_from_killed_job(spark, database):
    log = LogTable(database, "log", "id bigint")
    log.append(0, spark.range(0, 3, 1, 1))
    (data_file,) = map(local_path, log.read().inputFiles())
    stale_task_dir = (
        data_file.parents[1]
        / "_temporary"
        / "0"
        / "task_1_0001_m_000000"
        / "batch_id=1"
    )
    stale_task_dir.mkdir(parents=True)
    shutil.copy(data_file, stale_task_dir)
    log.append(1, spark.range(3, 4))
    assert collect_sorted_rows(log.read()) == [(0,), (1,), (2,), (3,)]


def test_replace_managed_allows_self_overwrite_of_managed_table(spark, database):
    spark.range(2).write.saveAsTable(database.qualified("numbers"))
    writer = Database(spark, database.name, replace_managed=True)
    with pytest.raises(Exception, match="boom"):
        writer.write(
            "numbers",
            spark.range(1).select(F.raise_error("boom").cast("int").alias("id")),
        )
    writer.write("numbers", database.read("numbers").selectExpr("id + 1 AS next"))
    assert collect_sorted_rows(
        reopen_database(database).read("numbers").select("next")
    ) == [(1,), (2,)]


def test_migration_overwrites_target_and_detects_mismatches(spark, database, tmp_path):
    df = make_df(
        spark,
        "id int, values array<double>",
        [(1, [math.nan]), (1, [math.nan]), (None, None)],
    )
    options = [
        "--database",
        database.name,
        "--target-location",
        str(tmp_path),
        "--target-catalog",
        "spark_catalog",
    ]
    for version in (spark.range(9), df):
        database.write("things", version)
        main(["migrate", "migrated", "--format", "orc", *options])
    target = spark.table("spark_catalog.migrated.things")
    assert all(file.endswith(".orc") for file in target.inputFiles())
    sources = df, df.distinct(), df.fillna(0)
    assert [
        spark.range(1)
        .select(migration.count_mismatched_rows(source, target))
        .first()[0]
        for source in sources
    ] == [0, 1, 2]


def test_error_identifies_unknown_catalog_format_or_database(spark, database):
    with pytest.raises(ValueError, match="no catalog elsewhere"):
        Database.scratch(spark, catalog_name="elsewhere")
    with pytest.raises(Exception, match="data source: papyrus"):
        Database.scratch(spark, table_format="papyrus").write("numbers", spark.range(1))
    with pytest.raises(MissingTableError, match="nowhere"):
        Database(spark, "nowhere")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.sparkContext.getConf().get(scratch.CHECKPOINT_DIR_KEY))
    before = set(checkpoint_dir.glob("*/rdd-*"))
    df = scratch.materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - before and df.count() == 3
    parquet_files = map(local_path, scratch.materialize_as_parquet(df).inputFiles())
    assert all(
        file.is_relative_to(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
        for file in parquet_files
    )


def test_cli_command_cleans_up_only_its_own_scratch_data(
    spark, database, awkward_export, tmp_path
):
    def snapshot_scratch_state():
        folders = Path(scratch.get_shared_folder(spark)).iterdir()
        return sorted(folders), collect_sorted_rows(spark.sql("SHOW DATABASES"))

    database.write("numbers", scratch.materialize_as_parquet(spark.range(3)))
    before = snapshot_scratch_state()
    for name in ("build_clean", "scan_users_file"):
        main(["query", awkward_export, name, "--output", str(tmp_path / name)])
    assert snapshot_scratch_state() == before
    assert (
        database.read("numbers").count()
        == spark.read.parquet(str(tmp_path / "build_clean")).count()
        == 3
    )
    assert len(list(Path(awkward_export).iterdir())) == len(awkward.TABLES)


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert scratch.get_shared_folder(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_folder(make_stub_session("yarn"))
