"""A catalog database that replaces tables by switching between versioned directories.

Overwriting Parquet in place deletes the old data before the new data exists. Instead, each write
goes to a new versioned directory, a *release*, and the catalog is updated once it is complete:

    <location>/<table>/000007/part-*.parquet
    <location>/<table>/000007/_release.json     commit marker, written last

A failed write therefore leaves the old table readable, partial output is never read, and a table
can be rebuilt from its own data. `_release.json` also lets a session without a persistent
metastore rediscover the tables. Releases are never deleted; `expired_folders` lists those a
retention policy may remove. Each table supports one writer at a time.
"""

import json
import re
import secrets
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwise.scratch import new_scratch_folder, register_cleanup
from reelwise.storage import catalog
from reelwise.storage.catalog import ManagedTableError
from reelwise.storage.folders import Folder

PARQUET = "parquet"

_RELEASE_FILE = "_release.json"
_IDENTIFIER_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


class MissingTableError(LookupError):
    """Raised when a required table has not been written or has been dropped."""


@dataclass(frozen=True)
class _Release:
    location: str
    schema: dict
    partition_by: str | None = None
    tag: Any = None
    file_format: str = PARQUET


class Database:
    """A set of tables under one root directory. Without `location`, the database must already be in the catalog.

    `run_id` identifies a pipeline run. Rerunning with the same ID skips tables that the run has
    already built; with no ID or a new one, every table is rebuilt.

    `catalog_name` defaults to the session's current catalog, and `table_format` is the Spark format
    for new tables. Managed tables created by other tools are always readable. Replacing or dropping
    them requires `replace_managed`, because Spark also deletes their data.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        run_id: str | None = None,
        *,
        catalog_name: str | None = None,
        table_format: str = PARQUET,
        replace_managed: bool = False,
    ):
        catalog_name = _validate_identifier(
            catalog_name or spark.catalog.currentCatalog()
        )
        catalog.require_catalog(spark, catalog_name)
        self.spark = spark
        self.name = _validate_identifier(name)
        self.namespace = f"{catalog_name}.{name}"
        self.run_id = run_id
        self._format = _validate_identifier(table_format.lower())
        self._replaceable = (
            {None, "EXTERNAL", "MANAGED"} if replace_managed else {None, "EXTERNAL"}
        )
        self._registered: dict[str, _Release] = {}

        location = location or catalog.database_location(spark, self.namespace)
        if location is None:
            raise MissingTableError(
                f"The catalog has no database {self.namespace}, and no location was given."
            )
        self._folder = Folder(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION ?",
            [self._folder.uri],
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, run_id: str | None = None, **options: Any
    ) -> Self:
        """Create an empty temporary database in the session's shared scratch directory."""
        database = cls(
            spark,
            f"scratch_{uuid.uuid4().hex}",
            new_scratch_folder(spark, "database"),
            run_id,
            **options,
        )
        register_cleanup(
            spark.sql, f"DROP DATABASE IF EXISTS {database.namespace} CASCADE"
        )
        return database

    @property
    def location(self) -> str:
        """The URI of the database's root directory."""
        return self._folder.uri

    def qualified(self, table: str) -> str:
        """Return the fully qualified table name for use in SQL and `spark.table`."""
        return f"{self.namespace}.{self._bare(table)}"

    def tables(self) -> list[str]:
        """List table names, including those not yet registered in this session's catalog. Views are excluded."""
        registered = catalog.list_tables(self.spark, self.namespace)
        committed = (
            name
            for name in self._folder.names(".")
            if _IDENTIFIER_PATTERN.fullmatch(name) and self._current(name)
        )
        return sorted({*registered, *committed})

    def exists(self, table: str) -> bool:
        """Return whether the table is in the catalog or has a current release."""
        return (
            self.spark.catalog.tableExists(self.qualified(table))
            or self._current(table) is not None
        )

    def read(self, table: str) -> DataFrame:
        """Read a table's current data by qualified or unqualified name. Also supports tables created by other tools."""
        return self.spark.table(self._resolve(table))

    def stream(self, table: str) -> DataFrame:
        """Read an append-only table as a stream."""
        return self.spark.readStream.table(self._resolve(table))

    def tag(self, table: str) -> Any:
        """Return the tag that `write` stored with the table's data, or None."""
        release = self._current(table)
        return release.tag if release else None

    def release(self, table: str) -> str | None:
        """Return the table's current data location, which changes on every `write`."""
        release = self._current(table)
        return release.location if release else None

    def partitioning(self, table: str) -> str | None:
        """Return the partition column used by `write`, if any."""
        release = self._current(table)
        return release.partition_by if release else None

    def format_of(self, table: str) -> str:
        """Return the table's format as recorded in the catalog."""
        return catalog.table_format(self.spark, self._resolve(table))

    def require_replaceable(self, *tables: str) -> None:
        """Raise `ManagedTableError` unless all the tables may be replaced or dropped."""
        for name in map(self.qualified, tables):
            if catalog.table_type(self.spark, name) not in self._replaceable:
                raise ManagedTableError(
                    f"{name} is a view, or a managed table that is replaced only on request."
                )

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        tag: Any = None,
    ) -> DataFrame:
        """Create the table or replace its data and schema, then read it back.

        `tag` is a JSON value committed atomically with the data, such as a job's progress.
        """
        release_dir = self._next_folder(table)
        name = self.qualified(table)
        # Dropping a managed table deletes the directory that holds its releases, so stage the data elsewhere.
        is_managed = catalog.table_type(self.spark, name) == "MANAGED"
        output_dir = f"_draft-{uuid.uuid4().hex}" if is_managed else release_dir
        df.write.save(
            f"{self.location}/{output_dir}", self._format, partitionBy=partition_by
        )
        if is_managed:
            self.spark.sql(f"DROP TABLE {name}")
            self._folder.rename(output_dir, release_dir)
        schema = df.schema.toNullable().jsonValue()
        self._commit(
            release_dir,
            _Release(
                f"{self.location}/{release_dir}",
                schema,
                partition_by,
                tag,
                self._format,
            ),
        )
        return self.read(table)

    def build(
        self,
        table: str,
        compute: Callable[..., DataFrame],
        *args: Any,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Write the result of `compute(*args)` to the table, unless this run has already built it."""
        if self.run_id is not None and self.tag(table) == self.run_id:
            return self.read(table)
        return self.write(
            table, compute(*args), partition_by=partition_by, tag=self.run_id
        )

    def create(
        self, table: str, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            release_dir = self._next_folder(table)
            location = f"{self.location}/{release_dir}"
            self._commit(
                release_dir,
                _Release(
                    location,
                    schema.toNullable().jsonValue(),
                    partition_by,
                    None,
                    self._format,
                ),
            )
        self._resolve(table)

    def link(self, table: str, path: str, schema: StructType) -> None:
        """Register external Parquet data as a read-only table without copying it."""
        self._commit(
            self._next_folder(table),
            _Release(Folder(self.spark, path).uri, schema.jsonValue()),
        )
        self._resolve(table)

    def append(
        self, table: str, df: DataFrame, partitions: Sequence[int | str | None]
    ) -> None:
        """Append rows to a table. For a partitioned table, `partitions` lists the partition values in `df`.

        An interrupted append may leave partial output. Partitions are registered before the
        write so that a retry can see which rows were already written.
        """
        name = self._resolve(table)
        release = self._current(table)
        if release is None or not release.location.startswith(
            f"{self.location}/{self._bare(table)}/"
        ):
            raise ValueError(
                f"{name} was not written by this library, so it cannot be appended to."
            )
        if release.partition_by and partitions:
            partition_specs = f"PARTITION ({release.partition_by} = ?) " * len(
                partitions
            )
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}",
                list(partitions),
            )
        # Use a random attempt ID, or Hadoop would also commit task output left by an earlier, killed job.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.save(
            release.location,
            release.file_format,
            mode="append",
            partitionBy=release.partition_by,
        )

    def partitions(self, table: str) -> list[str]:
        """Return a partitioned table's partition values as strings."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self._resolve(table)}"
        ).collect()
        return [row.partition.split("=", 1)[1] for row in partition_rows]

    def drop(self, *tables: str) -> None:
        """Drop the tables if they exist, or none if any is protected. Data files are deleted for managed tables only."""
        for table, release_dir in [
            (table, self._next_folder(table)) for table in tables
        ]:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
            if self._current(table):
                self._commit(release_dir, None)

    def expired_folders(self, table: str) -> list[str]:
        """List the directories of releases and failed writes that precede the table's current release."""
        release_dirs = self._folders_newest_first(table)
        current = self._newest_complete(release_dirs)
        return (
            [
                f"{self.location}/{path}"
                for path in release_dirs[release_dirs.index(current) + 1 :]
            ]
            if current
            else []
        )

    def _bare(self, table: str) -> str:
        *namespace, name = table.split(".")
        if namespace not in ([], [self.name], self.namespace.split(".")):
            raise ValueError(f"{table} is not a table of the database {self.name}.")
        return _validate_identifier(name)

    def _numbers(self, table: str) -> list[int]:
        return [
            int(name)
            for name in self._folder.names(self._bare(table))
            if name.isdigit()
        ]

    def _folders_newest_first(self, table: str) -> list[str]:
        return [
            f"{self._bare(table)}/{version:06d}"
            for version in sorted(self._numbers(table), reverse=True)
        ]

    def _next_folder(self, table: str) -> str:
        """Check that the table may be replaced and return the directory for its next release."""
        self.require_replaceable(table)
        return f"{self._bare(table)}/{max(self._numbers(table), default=0) + 1:06d}"

    def _newest_complete(self, release_dirs: list[str]) -> str | None:
        return next(
            (
                path
                for path in release_dirs
                if self._folder.has(f"{path}/{_RELEASE_FILE}")
            ),
            None,
        )

    def _current(self, table: str) -> _Release | None:
        release_dir = self._newest_complete(self._folders_newest_first(table))
        metadata = (
            json.loads(self._folder.read_text(f"{release_dir}/{_RELEASE_FILE}"))
            if release_dir
            else None
        )
        return _Release(**metadata) if metadata else None

    def _commit(self, release_dir: str, release: _Release | None) -> None:
        self._folder.create_text(
            f"{release_dir}/{_RELEASE_FILE}",
            json.dumps(asdict(release) if release else None),
        )

    def _resolve(self, table: str) -> str:
        """Ensure the catalog entry points to the current release and return the qualified table name."""
        name = self.qualified(table)
        release = self._current(table)
        is_in_catalog = self.spark.catalog.tableExists(name)
        if release is None and not is_in_catalog:
            raise MissingTableError(f"The table {name} does not exist.")
        if release and not (is_in_catalog and self._registered.get(name) == release):
            table_spec = (
                StructType.fromJson(release.schema),
                release.partition_by,
                release.file_format,
            )
            catalog.register_external_table(
                self.spark, name, release.location, *table_spec
            )
            self._registered[name] = release
        self.spark.catalog.refreshTable(name)
        return name


def _validate_identifier(name: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a plain name of lower-case letters, digits and underscores."
        )
    return name
