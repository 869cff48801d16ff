"""Versioned Parquet tables with atomic multi-table commits.

Overwriting Parquet in place deletes before it writes, so a job that fails midway loses rows and can
leave records inconsistent with their tags. Instead, every write goes to a new directory, and a
numbered manifest file then lists the active directories::

    <folder>/data/<write>/table=<name>/part=<label>/*.parquet
    <folder>/versions/00000007.json

A failed job leaves the last version intact, and previously read DataFrames stay valid. Commits
never delete data: ``retired_folders`` lists what retention may remove. Only one writer at a time is
supported; a writer on a stale version fails instead of overwriting a concurrent commit.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterhouse.runtime.files import HadoopFileSystem
from meterhouse.runtime.session import (
    run_concurrently,
    create_local_dataframe,
    unsorted_writes,
)

TABLE = "table"
PART = "part"
_WRITE_DIR_PATTERN = re.compile("data/[0-9a-f]{32}")

Folders = Mapping[str, list[str]]
Notes = Mapping[str, Any]


@dataclass(frozen=True)
class Version:
    """A snapshot of each table's directories and the job metadata (``notes``) committed with it."""

    number: int = 0
    folders: Folders = field(default_factory=dict)
    notes: Notes = field(default_factory=dict)


class TableSet:
    """The tables under a root directory, pinned to the version that was current when opened.

    If the directory does not exist yet, all tables are empty.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, str]
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.schemas = schemas
        self.files = HadoopFileSystem(spark, self.folder)
        self.version = self._latest_version()

    def reload(self) -> None:
        """Refresh to the latest committed version."""
        self.version = self._latest_version()

    def folders(self, table: str) -> list[str]:
        """Return a table's active directories, relative to the root directory."""
        return list(self.version.folders.get(table, []))

    def path(self, folder: str) -> str:
        """Resolve a relative path against the root directory."""
        return f"{self.folder}/{folder}"

    def read(self, table: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a whole table, or only the given directories, which need not be committed."""
        folders = self.folders(table) if folders is None else folders
        if not folders:
            return create_local_dataframe(self.spark, [], self.schemas[table])
        reader = self.spark.read.schema(self.schemas[table])
        return reader.parquet(*map(self.path, folders), pathGlobFilter="*.parquet")

    def write(self, table: str, df: DataFrame) -> list[str]:
        """Write a DataFrame to new directories, which are invisible to readers until committed.

        The output is partitioned by the ``part`` column, if present.
        """
        root = f"{self._new_write()}/{TABLE}={table}"
        partition_cols = [PART] if PART in df.columns else []
        casts = (
            f"cast({name} AS {sql_type}) AS {name}"
            for name, sql_type in self._columns(table)
        )
        df = df.selectExpr(*casts, *partition_cols)
        self._save(df, root if partition_cols else f"{root}/{PART}=all", partition_cols)
        return self._children(root)

    def write_routed(self, df: DataFrame) -> Folders:
        """Like ``write``, but route rows to multiple tables by their ``table`` column in one pass.

        Columns outside a row's target table schema are set to null.
        """
        tables_by_column = defaultdict(list)
        for table in self.schemas:
            for column in self._columns(table):
                tables_by_column[column].append(repr(table))
        casts = (
            f"if({TABLE} IN ({', '.join(tables)}), cast({name} AS {sql_type}), NULL) AS {name}"
            for (name, sql_type), tables in tables_by_column.items()
        )
        root = self._new_write()
        df = df.selectExpr(
            *casts, TABLE, PART if PART in df.columns else f"'all' AS {PART}"
        )
        self._save(df, root, [TABLE, PART])
        return {
            table: self._children(f"{root}/{TABLE}={table}") for table in self.schemas
        }

    def publish(self, folders: Folders, metadata: Notes | None = None) -> None:
        """Atomically commit a version that points the given tables at the given directories."""
        manifest = {
            "folders": {**self.version.folders, **folders},
            "notes": {**self.version.notes, **(metadata or {})},
        }
        next_version = self.version.number + 1
        self.files.create_text(
            self._version_path(next_version), json.dumps(manifest, indent=1)
        )
        self.version = Version(next_version, **manifest)

    def extend(self, folders: Folders, metadata: Notes | None = None) -> None:
        """Atomically add directories to the given tables."""
        self.publish(
            {table: self.folders(table) + folders[table] for table in folders}, metadata
        )

    def overwrite(
        self, dfs: Mapping[str, DataFrame], metadata: Notes | None = None
    ) -> None:
        """Replace the full contents of the given tables."""
        self.publish(self._write_all(dfs), metadata)

    def append(
        self, dfs: Mapping[str, DataFrame], metadata: Notes | None = None
    ) -> None:
        """Append rows to the given tables."""
        self.extend(self._write_all(dfs), metadata)

    def create_views(self, tables: Iterable[str]) -> None:
        """Register each table as a temporary view with the same name."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table)

    def held(self, table: str) -> DataFrame:
        """Read all stored rows of a table, including superseded and uncommitted data."""
        roots = (f"{write_dir}/{TABLE}={table}" for write_dir in self._writes())
        return self.read(
            table, [folder for root in roots for folder in self._children(root)]
        )

    def retired_folders(self, min_age: timedelta = timedelta()) -> list[str]:
        """Return paths unreferenced for at least ``min_age``: superseded data and aborted writes.

        They are safe to delete once no writer is running and no reader uses an older version.
        """
        cutoff = datetime.now(UTC) - min_age
        used = {
            d
            for v in self._versions_since(cutoff)
            for dirs in v.folders.values()
            for d in dirs
        }
        parents = {folder.rsplit("/", depth)[0] for folder in used for depth in (1, 2)}
        expired, pending = [], self._writes()
        while pending:
            folder = pending.pop()
            if folder in parents:
                pending += self._children(folder)
            elif (
                folder not in used and self.files.modified(self.path(folder)) <= cutoff
            ):
                expired.append(self.path(folder))
        return sorted(expired)

    def _save(self, df: DataFrame, folder: str, partition_cols: list[str]) -> None:
        with unsorted_writes(df.sparkSession):
            df.write.parquet(
                self.path(folder), partitionBy=partition_cols, compression="zstd"
            )

    def _new_write(self) -> str:
        return f"data/{self.files.claim_folder(self.path('data'))}"

    def _writes(self) -> list[str]:
        return [
            folder
            for folder in self._children("data")
            if _WRITE_DIR_PATTERN.fullmatch(folder)
        ]

    def _versions_since(self, cutoff: datetime) -> Iterator[Version]:
        """Yield versions from the latest back to the one that was current at ``cutoff``."""
        for number in range(self._latest_version().number, 0, -1):
            yield self._read_version(number)
            if self.files.modified(self._version_path(number)) <= cutoff:
                return

    def _write_all(self, dfs: Mapping[str, DataFrame]) -> Folders:
        written = run_concurrently(
            self.spark, lambda table: self.write(table, dfs[table]), dfs
        )
        return dict(zip(dfs, written, strict=True))

    def _columns(self, table: str) -> list[tuple[str, str]]:
        schema = StructType.fromDDL(self.schemas[table])
        return [(column.name, column.dataType.simpleString()) for column in schema]

    def _children(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in self.files.names(self.path(folder))]

    def _latest_version(self) -> Version:
        names = self.files.names(self.path("versions"))
        return (
            self._read_version(int(names[-1].removesuffix(".json")))
            if names
            else Version()
        )

    def _read_version(self, number: int) -> Version:
        return Version(
            number, **json.loads(self.files.read_text(self._version_path(number)))
        )

    def _version_path(self, number: int) -> str:
        return self.path(f"versions/{number:08d}.json")


def part_of(folder: str) -> str:
    """Extract the ``part`` partition value from a directory path."""
    return folder.rpartition(f"/{PART}=")[2]
