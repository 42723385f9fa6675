"""Named Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before it writes the new one, so a failed job loses the
data, and a table cannot be overwritten from its own rows. Here every write goes to a new folder,
and a small versioned manifest lists the folders that make up each table. Writing the next manifest
commits any number of tables atomically. Readers of an earlier version are unaffected, and
``Warehouse.unused_folders`` tells a retention job what it may delete.

A table may be partitioned into integer *ranges*, such as years, each in its own folder. A range
partition can then be read or replaced without scanning the others.
"""

from __future__ import annotations

import itertools
import json
import posixpath
import re
import threading
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from tallystar.concurrency import map_concurrently
from tallystar.operators.groups import top_n_per_group
from tallystar.schema import to_ddl
from tallystar.session import get_file_listing_settings, temporary_defaults
from tallystar.sources.exports import create_zstd_writer
from tallystar.sources.folders import Folder
from tallystar.sources.sizes import small_splits

# Number of appended folders in a tier that triggers compaction into one folder of the next tier.
FOLDERS_PER_TIER = 8

# Number of recent versions whose files ``Warehouse.expire`` retains for in-flight readers.
KEPT_VERSIONS = 100


class TableExistsError(ValueError):
    """Raised when creating a table whose name is already in use."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modified a table between a transaction's start and its commit."""


@dataclass(frozen=True)
class TableMetadata:
    """A manifest entry: column types, data folders, and table properties (``notes``)."""

    types: dict[str, str]
    parts: list[str]
    notes: dict[str, Any]


class Snapshot:
    """A point-in-time view of a warehouse's tables, isolated from later commits."""

    def __init__(
        self, spark: SparkSession, data_root: str, tables: Mapping[str, TableMetadata]
    ):
        self.spark = spark
        self.tables = dict(tables)
        self._data_root = data_root

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, range_ids: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the range partitions in ``range_ids``."""
        if name not in self:
            raise LookupError(f"There is no table named {name}.")
        table = self.tables[name]
        parts = [
            part
            for part in table.parts
            if range_ids is None or _parse_partition_range(part) in range_ids
        ]
        return self._scan(TableMetadata(table.types, parts, table.notes))

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's Parquet folders."""
        return [self._path(part) for part in self.tables[name].parts]

    def notes(self, name: str) -> dict[str, Any]:
        """Return a table's properties, or an empty dict if the table does not exist."""
        return self.tables[name].notes if name in self else {}

    def _scan(self, table: TableMetadata) -> DataFrame:
        if not table.parts:
            null_cols = (
                lit(None).cast(dtype).alias(name) for name, dtype in table.types.items()
            )
            return self.spark.range(0).select(*null_cols)
        reader = self.spark.read.schema(to_ddl(table.types)).option(
            "recursiveFileLookup", "true"
        )
        with temporary_defaults(self.spark, get_file_listing_settings(self.spark)):
            df = reader.parquet(*map(self._path, table.parts))
        if "keys" in table.notes and len(table.parts) > 1:
            return _deduplicate_by_key(df, table.notes["keys"], table.notes["order"])
        return df

    def _path(self, part: str) -> str:
        return posixpath.join(self._data_root, part)


class Transaction(Snapshot):
    """A multi-table transaction. It reads its own writes; others see them only after the commit."""

    def __init__(
        self, spark: SparkSession, data_root: str, tables: Mapping[str, TableMetadata]
    ):
        super().__init__(spark, data_root, tables)
        self.written: list[str] = []

    def declare(
        self, name: str, schema: Mapping[str, str], exist_ok: bool = False
    ) -> None:
        """Create an empty table with the given schema."""
        if not exist_ok:
            self._require_free(name)
        self.tables.setdefault(name, TableMetadata(dict(schema), [], {}))

    def create(self, name: str, df: DataFrame, range_col: Column | None = None) -> None:
        """Create a table from ``df``, optionally partitioned by non-null integer ``range_col``."""
        self._require_free(name)
        self.replace(name, df, range_col)

    def replace(
        self, name: str, df: DataFrame, range_col: Column | None = None
    ) -> None:
        """Overwrite a table with ``df``, which may be derived from the table itself."""
        parts = self._write(df, range_col)
        self.tables[name] = TableMetadata(dict(df.dtypes), parts, self.notes(name))

    def append(self, name: str, df: DataFrame, range_col: Column | None = None) -> None:
        """Append ``df`` to a table, creating the table if it does not exist.

        Columns are matched by name and cast to the table's schema. Missing columns are filled
        with nulls, and columns that are not in the schema are rejected.
        """
        if name in self:
            self._require_columns(name, df.columns)
            df = df.to(StructType.fromDDL(to_ddl(self.tables[name].types)))
        self._add_folder(name, dict(df.dtypes), *self._write(df, range_col))

    def upsert(
        self, name: str, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        """Upsert ``df``, keeping for each key the row that sorts first by ``order`` in any write.

        ``order`` lists column names, with a leading ``-`` for descending; null is the lowest value.
        This is merge-on-read: the rows are appended, and every read filters out superseded rows.
        """
        self.declare(name, dict(df.dtypes), exist_ok=True)
        self.note(name, keys=list(keys), order=list(order))
        self.append(name, _deduplicate_by_key(df, keys, order))

    def distribute(
        self,
        df: DataFrame,
        destination: Column,
        table_columns: Mapping[str, Sequence[str]],
    ) -> dict[str, DataFrame]:
        """Append each row to the table named by ``destination``, computing ``df`` only once.

        ``table_columns`` lists the columns of each table. Returns the appended rows by table name.
        """
        dtypes = dict(df.dtypes)
        schemas = {
            name: {c: dtypes[c] for c in cols} for name, cols in table_columns.items()
        }
        for name in table_columns:
            if (
                name in self
                and not schemas[name].items() <= self.tables[name].types.items()
            ):
                raise ValueError(
                    f"The rows do not have the columns and types of {name}."
                )

        parent = self._new_folder(tier=0)
        routed_df = df.withColumn("for_table", destination)
        create_zstd_writer(routed_df).partitionBy("for_table").parquet(
            self._path(parent)
        )
        output_dir = Folder(self.spark, self._path(parent))
        appended_dfs = {}
        for name in table_columns:
            folders = (
                [f"{parent}/for_table={name}"]
                if f"for_table={name}" in output_dir
                else []
            )
            self._add_folder(name, schemas[name], *folders)
            appended_dfs[name] = self._scan(TableMetadata(schemas[name], folders, {}))
        return appended_dfs

    def add_columns(self, name: str, schema: Mapping[str, str]) -> None:
        """Add any missing columns to a table's schema. They are null in existing rows."""
        table = self.tables[name]
        new_types = {
            column: dtype
            for column, dtype in schema.items()
            if column not in table.types
        }
        self.tables[name] = TableMetadata(
            table.types | new_types, table.parts, table.notes
        )

    def take_out(self, name: str, range_ids: Collection[int | None]) -> DataFrame:
        """Remove range partitions from a table and return their rows, to be rewritten and appended.

        A range ID of None selects all unpartitioned rows.
        """
        table = self.tables[name]
        removed_df = self.read(name, range_ids)
        remaining_parts = [
            part
            for part in table.parts
            if _parse_partition_range(part) not in range_ids
        ]
        self.tables[name] = TableMetadata(table.types, remaining_parts, table.notes)
        return removed_df

    def note(self, name: str, **properties: Any) -> None:
        """Set JSON table properties, such as a job's progress, that commit along with the data."""
        table = self.tables[name]
        self.tables[name] = TableMetadata(
            table.types, table.parts, {**table.notes, **properties}
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table, replacing any existing table named ``new_name``."""
        self.tables[new_name] = self.tables.pop(name)

    def pin(self, name: str, clone_name: str) -> None:
        """Create a shallow clone of a table's current contents, without copying any files."""
        self.tables[clone_name] = self.tables[name]

    def drop(self, name: str) -> None:
        """Drop a table if it exists, without deleting its data files."""
        self.tables.pop(name, None)

    def _new_folder(self, tier: int) -> str:
        folder = f"{uuid.uuid4().hex}.{tier}"
        self.written.append(self._path(folder))
        return folder

    def _write(
        self, df: DataFrame, range_col: Column | None = None, tier: int = 0
    ) -> list[str]:
        folder = self._new_folder(tier)
        if range_col is None:
            create_zstd_writer(df).parquet(self._path(folder))
            return [folder]
        writer = create_zstd_writer(df.withColumn("in_range", range_col)).partitionBy(
            "in_range"
        )
        # Use small splits because each task sorts its rows by the partition column.
        with small_splits(self.spark):
            writer.parquet(self._path(folder))
        entries = (
            f"{folder}/{name}"
            for name in Folder(self.spark, self._path(folder)).names()
        )
        return sorted(
            part for part in entries if _parse_partition_range(part) is not None
        )

    def _add_folder(self, name: str, schema: dict[str, str], *folders: str) -> None:
        """Add folders to a table and run tiered compaction on its unpartitioned folders.

        After n appends a table has O(log n) folders, and each row was rewritten O(log n) times.
        """
        table = self.tables.get(name, TableMetadata(schema, [], {}))
        parts = [*table.parts, *folders]
        for tier in itertools.count():
            tier_parts = [
                part
                for part in parts
                if _parse_partition_range(part) is None
                and _parse_compaction_tier(part) == tier
            ]
            if len(tier_parts) < FOLDERS_PER_TIER:
                break
            df = self._scan(TableMetadata(table.types, tier_parts, table.notes))
            compacted_parts = self._write(df, tier=tier + 1)
            parts = [
                *(part for part in parts if part not in tier_parts),
                *compacted_parts,
            ]
        self.tables[name] = TableMetadata(table.types, parts, table.notes)

    def _require_free(self, name: str) -> None:
        if name in self:
            raise TableExistsError(f"There is already a table named {name}.")

    def _require_columns(self, name: str, columns: Sequence[str]) -> None:
        missing = [
            column for column in columns if column not in self.tables[name].types
        ]
        if missing:
            raise ValueError(f"The table {name} has no column {', '.join(missing)}.")


class Warehouse:
    """A catalog of tables stored under one root folder.

    Instances are thread-safe. Concurrent writes from separate applications are safe only on file
    systems where rename is atomic and fails if the target exists, such as HDFS.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._data_root = posixpath.join(root, "data")
        self._manifests = Folder(spark, posixpath.join(root, "manifests"))
        self._lock = threading.RLock()
        self._version = 0
        self._tables: dict[str, TableMetadata] = {}
        # Maps each manifest and folder written by this instance to the last version that used it.
        self._own_paths: dict[str, int] = {}

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        with self._lock:
            current_manifest, next_manifest = (
                _manifest_name(self._version + i) for i in (0, 1)
            )
            if (
                next_manifest in self._manifests
                or current_manifest not in self._manifests
            ):
                self._load_latest()
            return Snapshot(self.spark, self._data_root, self._tables)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit all changes made in the ``with`` block, or none if it raises."""
        before = self.snapshot().tables
        transaction = Transaction(self.spark, self._data_root, before)
        yield transaction
        self.commit(before, transaction.tables)
        with self._lock:
            self._own_paths.update(dict.fromkeys(transaction.written, self._version))

    def commit(
        self, before: Mapping[str, TableMetadata], after: Mapping[str, TableMetadata]
    ) -> None:
        """Commit the diff between two states, raising if another writer changed the same tables."""
        changed = {
            name for name in {*before, *after} if before.get(name) != after.get(name)
        }
        if not changed:
            return
        with self._lock:
            current = self.snapshot().tables
            conflicts = sorted(
                name for name in changed if current.get(name) != before.get(name)
            )
            if conflicts:
                raise ConcurrentWriteError(
                    f"Changed meanwhile: {', '.join(conflicts)}."
                )
            tables = {
                name: table for name, table in current.items() if name not in changed
            }
            tables.update(
                (name, table) for name, table in after.items() if name in changed
            )
            manifest = json.dumps(
                {name: asdict(table) for name, table in tables.items()}
            )
            self._manifests.add_text(_manifest_name(self._version + 1), manifest)
            self._version, self._tables = self._version + 1, tables
            manifest_path = posixpath.join(
                self.root, "manifests", _manifest_name(self._version)
            )
            referenced_paths = [
                manifest_path,
                *(self._in_use() & self._own_paths.keys()),
            ]
            self._own_paths.update(dict.fromkeys(referenced_paths, self._version))

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, commit, and return a DataFrame over the stored data."""
        return self.publish({name: df}).read(name)

    def publish(self, tables: Mapping[str, DataFrame]) -> Snapshot:
        """Write several tables concurrently, replacing any existing ones in a single commit."""
        with self.transaction() as transaction:
            map_concurrently(
                self.spark, lambda item: transaction.replace(*item), tables.items()
            )
        return transaction

    def create_views(self) -> None:
        """Register each committed table as a temporary view of the same name for ``spark.sql``."""
        snapshot = self.snapshot()
        for name in snapshot.tables:
            if name.isidentifier():
                snapshot.read(name).createOrReplaceTempView(name)

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders: earlier versions, and failed or in-progress writes."""
        existing = Folder(self.spark, self._data_root).names()
        return sorted(
            {posixpath.join(self._data_root, name) for name in existing}
            - self._in_use()
        )

    def expire(self) -> None:
        """Delete files written by this instance and unused by the last ``KEPT_VERSIONS`` versions.

        Jobs that run continuously call this after every commit.
        """
        with self._lock:
            referenced_paths = self._in_use()
            for path, last_version in list(self._own_paths.items()):
                if (
                    path not in referenced_paths
                    and last_version + KEPT_VERSIONS <= self._version
                ):
                    Folder(self.spark, path).remove()
                    del self._own_paths[path]

    def _in_use(self) -> set[str]:
        parts = (
            part for table in self.snapshot().tables.values() for part in table.parts
        )
        return {posixpath.join(self._data_root, part.split("/")[0]) for part in parts}

    def _load_latest(self) -> None:
        manifest_names = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        if manifest_names:
            entries = json.loads(self._manifests.read_text(max(manifest_names)))
            self._version = int(max(manifest_names).removesuffix(".json"))
            self._tables = {
                name: TableMetadata(**entry) for name, entry in entries.items()
            }


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return top_n_per_group(
        df, keys, [desc(c[1:]) if c.startswith("-") else c for c in order]
    )


def _parse_partition_range(part: str) -> int | None:
    match = re.search(r"/in_range=(-?[0-9]+)$", part)
    return int(match[1]) if match else None


def _parse_compaction_tier(part: str) -> int:
    return int(part.split("/")[0].partition(".")[2] or 0)


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"
