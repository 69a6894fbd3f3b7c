"""Incremental tables with idempotent batch writes.

Write cost scales with batch size rather than table size, and reads for a batch scan only the
relevant partitions. Instantiating a table creates it if it does not exist.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelwise.operators.joins import Lookup
from reelwise.session import max_shuffle_partitions
from reelwise.storage.database import Database

BATCH_ID = "batch_id"

# A keyed table is compacted once it exceeds this many batches. Its base is rewritten only when the
# changes reach this fraction of the base row count, which bounds write amplification.
BATCHES_BEFORE_COMPACTION = 32
CHANGED_SHARE_BEFORE_REWRITE = 0.25


class _BatchedTable:
    def __init__(
        self,
        database: Database,
        table: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self._database = database
        self._table = table
        self._keys = list(keys)
        self._schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()

    def _create(self, table: str, partition_by: str = BATCH_ID) -> None:
        self._database.create(
            table,
            StructType([*self._schema, StructField(BATCH_ID, LongType())]),
            partition_by,
        )

    def _stored(self, before: int | None = None) -> DataFrame:
        df = self._database.read(self._table)
        return df if before is None else df.filter(F.col(BATCH_ID) < before)

    def _as_stored(self, rows: DataFrame, batch_id: int | Column) -> DataFrame:
        typed_columns = [
            F.col(field.name).cast(field.dataType) for field in self._schema
        ]
        return rows.select(
            *typed_columns, F.lit(batch_id).cast("bigint").alias(BATCH_ID)
        )


class LogTable(_BatchedTable):
    """An append-only table. Rows are identified within a batch by `keys`, or by all columns if none are given.

    Partitioned by batch ID, or by the non-null integer column `partition_by`.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        partition_by: str = BATCH_ID,
    ):
        super().__init__(database, name, schema, keys)
        self._partition_by = partition_by
        self._create(name, partition_by)

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch, skipping rows already written by a previous attempt at the same batch."""
        rows = self._as_stored(rows, batch_id)
        is_batch_partitioned = self._partition_by == BATCH_ID
        partitions = (
            [batch_id]
            if is_batch_partitioned
            else rows.agg(F.collect_set(self._partition_by)).first()[0]
        )
        existing_df = self._stored().filter(
            (F.col(BATCH_ID) == batch_id) & F.col(self._partition_by).isin(partitions)
        )
        if not existing_df.isEmpty():
            existing_df = existing_df.select(rows.columns)
            rows = (
                rows.join(existing_df, self._keys, "left_anti")
                if self._keys
                else rows.exceptAll(existing_df)
            )
        output_df = (
            rows if is_batch_partitioned else rows.hint("rebalance", self._partition_by)
        )
        self._database.append(self._table, output_df, partitions)

    def read(
        self, before: int | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to batch IDs below `before` and to the given `partitions`."""
        df = self._stored(before)
        if partitions is not None:
            df = df.filter(F.col(self._partition_by).isin(list(partitions)))
        return df.select(self._schema.names)


class KeyedTable(_BatchedTable):
    """A merge-on-read table with one row per non-null key, supporting upserts on plain files.

    `<name>_base` holds the base snapshot and `<name>_changes` holds each batch's rows. The SQL view
    `<name>` merges them, keeping the latest version of each key. Rows outside the recent batches
    are bucketed by a hash of the first key column, using negative batch IDs as partition values.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        super().__init__(database, f"{name}_changes", schema, keys)
        self._name, self._base = name, f"{name}_base"
        self._create(self._base)
        self._create(self._table)
        if not database.exists(name):
            self._define_view()

    @staticmethod
    def origin_of(database: Database, name: str) -> Any:
        """Return the lineage metadata last passed to `replace` as `origin`, or None if the table does not exist."""
        return (database.tag(f"{name}_changes") or {}).get("origin")

    @property
    def origin(self) -> Any:
        """This table's lineage metadata. See `origin_of`."""
        return self.origin_of(self._database, self._name)

    def replace(self, rows: DataFrame, origin: Any = None) -> None:
        """Overwrite the table with rows that have unique keys. The JSON value `origin` is recorded on completion."""
        base_row_count = self._write(self._base, self._by_key(rows))
        self._write(
            self._table,
            self._database.read(self._base).limit(0),
            origin=origin,
            base_rows=base_row_count,
        )
        self._define_view()

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert rows that have unique keys. Batch IDs start at 0 and must not decrease."""
        self._database.append(self._table, self._as_stored(rows, batch_id), [batch_id])
        if len(self._batch_ids()) > BATCHES_BEFORE_COMPACTION:
            self._compact(before=batch_id)

    def next_batch_id(self) -> int:
        """Return an ID greater than all stored batch IDs."""
        return max(self._batch_ids(), default=-1) + 1

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch `before`.

        `matching` filters the read by key values. It must contain the first key column and may contain the others.
        """
        base = self._database.read(self._base)
        changes = self._stored(before)
        if matching is not None:
            base, changes = self._narrowed(base, changes, Lookup(matching.distinct()))
        return self._latest_rows(base, changes)

    def _batch_ids(self) -> list[int]:
        return [
            batch_id
            for batch_id in map(int, self._database.partitions(self._table))
            if batch_id >= 0
        ]

    def _bucket(self, buckets: int) -> Column:
        return -1 - F.pmod(
            F.xxhash64(F.col(self._keys[0]).cast(self._schema[self._keys[0]].dataType)),
            buckets,
        )

    def _by_key(self, rows: DataFrame) -> DataFrame:
        return self._as_stored(
            rows, self._bucket(max_shuffle_partitions(self._database.spark))
        )

    def _write(self, table: str, rows: DataFrame, **metadata: Any) -> int:
        """Overwrite the base or changes table and return the row count observed during the write."""
        sorted_df = rows.hint("rebalance", BATCH_ID).sortWithinPartitions(
            BATCH_ID, *self._keys
        )
        metrics = Observation()
        observed_df = sorted_df.observe(metrics, F.count("*").alias("rows"))
        self._database.write(
            table,
            observed_df,
            BATCH_ID,
            metadata | {"buckets": max_shuffle_partitions(self._database.spark)},
        )
        return metrics.get["rows"]

    def _narrowed(
        self, base: DataFrame, changes: DataFrame, lookup: Lookup
    ) -> list[DataFrame]:
        """Return base and changes DataFrames that merge to the latest rows for the lookup keys."""
        keys = lookup.rows.columns
        pruned_dfs = self._in_buckets_of(
            lookup.rows, {self._base: base, self._table: changes}
        )
        if len(keys) < len(self._keys):
            return [
                lookup.join(lookup.screen(df, keys), keys, "left_semi")
                for df in pruned_dfs
            ]

        # A full key has about one row per batch, so the stored rows need no skew detection. Treating the
        # base row as the oldest version lets a single join and scan cover both tables.
        base, changes = pruned_dfs
        versions_df = base.withColumn(BATCH_ID, F.lit(None)).unionByName(changes)
        keys_df = lookup.rows.select(
            [F.col(key).cast(self._schema[key].dataType) for key in keys]
        )
        return [
            base.limit(0),
            lookup.join(
                lookup.screen(versions_df, keys), keys, "left_semi", skewed_like=keys_df
            ),
        ]

    def _in_buckets_of(
        self, keys: DataFrame, tables: Mapping[str, DataFrame]
    ) -> list[DataFrame]:
        """Prune each table's buckets to those that may contain the keys, computed once per bucket count."""
        get_bucket_ids = cache(
            lambda buckets: keys.agg(F.collect_set(self._bucket(buckets))).first()[0]
        )
        pruned_dfs = []
        for table, df in tables.items():
            if metadata := self._database.tag(table):
                df = df.filter(
                    (F.col(BATCH_ID) >= 0)
                    | F.col(BATCH_ID).isin(get_bucket_ids(metadata["buckets"]))
                )
            pruned_dfs.append(df)
        return pruned_dfs

    def _compact(self, before: int) -> None:
        """Compact batches older than `before`. That batch stays separate so a retry can still read the prior state."""
        prior_df = self._stored(before)
        metadata = self._database.tag(self._table) or {"base_rows": 0}
        if prior_df.count() >= CHANGED_SHARE_BEFORE_REWRITE * metadata["base_rows"]:
            metadata["base_rows"] = self._write(
                self._base, self._by_key(self.read(before))
            )
            prior_df = prior_df.limit(0)
        compacted_df = self._by_key(self._latest_rows(prior_df.limit(0), prior_df))
        self._write(
            self._table,
            compacted_df.unionByName(self._stored().filter(F.col(BATCH_ID) >= before)),
            **metadata,
        )

    def _define_view(self) -> None:
        view, base, changes = map(
            self._database.qualified, (self._name, self._base, self._table)
        )
        self._database.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {self._latest_rows_sql(base, changes)}"
        )

    def _latest_rows(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        base, changes = (
            df.select(*self._schema.names, BATCH_ID) for df in (base, changes)
        )
        return self._database.spark.sql(
            self._latest_rows_sql("{base}", "{changes}"), base=base, changes=changes
        )

    def _latest_rows_sql(self, base: str, changes: str) -> str:
        """Build the merge query. Only the changes are ranked by batch; the much larger base is just anti-joined."""
        keys = ", ".join(self._keys)
        join_condition = " AND ".join(f"old.{key} = new.{key}" for key in self._keys)
        return f"""
            SELECT * EXCEPT ({BATCH_ID}) FROM {base} AS old ANTI JOIN {changes} AS new ON {join_condition}
            UNION ALL
            SELECT * EXCEPT ({BATCH_ID}, recency)
            FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {BATCH_ID} DESC) AS recency FROM {changes})
            WHERE recency = 1
        """
