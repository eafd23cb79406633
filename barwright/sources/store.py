"""Versioned Parquet tables under one root directory, with atomic writes.

Spark's overwrite mode deletes the old table before the new one exists, and a failed append can
leave partial output behind. Each write therefore goes to its own directory and is committed by
publishing a small numbered manifest that lists the table's current directories::

    raw/prices/write=00000001-3fa4c2d1/bar_year=2024/part-....parquet
    raw/prices/write=00000002-9b07e655/bar_year=2025/part-....parquet
    raw/prices/_versions/00000002.json

A table supports one writer at a time. Committed data is never deleted, so active readers are safe.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, row_number, struct
from pyspark.sql.types import StructType

from barwright.schemas import create_empty_df
from barwright.sources.catalog import Table, find_table
from barwright.sources.files import FileSystemClient
from barwright.sources.sizing import repartition_by_key

log = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """Raised when a required table has not been written yet."""


class EmptyOverwriteError(ValueError):
    """Raised when an overwrite would empty a table that must contain rows."""


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version. Version 0 means the table has never been written.

    ``built_from`` records the versions of the source tables that this table was derived from.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    last_replaced: int = 0
    has_upserts: bool = False
    built_from: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class WriteResult:
    """The row count of a write and a DataFrame that reads the written rows back."""

    row_count: int
    rows: DataFrame


@dataclass(frozen=True)
class ChangeSet:
    """Source rows a derived table has not processed, and the ``built_from`` to commit with them.

    Contains the full source if the derived table is new or the source has been overwritten.
    """

    rows: DataFrame
    is_whole_table: bool
    built_from: dict[str, int]


def _parse_version_number(folder: str) -> int:
    """Parse the version number from the name of a write directory."""
    return int(folder.removeprefix("write=").partition("-")[0])


class Store:
    """Reads and writes the tables of a price store on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystemClient(spark, self.root)

    def path(self, table: Table) -> str:
        """Return the table's base path."""
        return f"{self.root}/{table.layer}/{table.name}"

    def version(self, table: Table) -> TableVersion:
        """Return the table's latest committed version.

        Version numbers are contiguous, which allows a binary search. A stream commits too many
        versions to list them on every batch.
        """

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._version_file(table, number))

        upper = 1
        while not is_missing(upper):
            upper *= 2
        latest = bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_missing) - 1
        if latest == 0:
            return TableVersion()
        return TableVersion(
            **json.loads(self._files.read_text(self._version_file(table, latest)))
        )

    def exists(self, table: Table) -> bool:
        """Return whether the table has a committed version."""
        return self._files.exists(self._version_file(table, 1))

    def version_numbers(self, *tables: Table) -> dict[str, int]:
        """Return the tables' current version numbers in the format of ``built_from``."""
        return {str(table): self.version(table).number for table in tables}

    def scan(self, layer: str, name: str) -> DataFrame:
        """Read a table by layer and name."""
        return self.read(find_table(layer, name))

    def read(
        self, table: Table, after: int = 0, partitions: Column | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to the rows written after a given version.

        ``partitions`` is a predicate on the partition column, used for partition pruning.
        """
        if table.streamed and self._files.exists(self.path(table)):
            return self.spark.read.schema(table.schema).parquet(self.path(table))
        return self._read_version(table, self.version(table), after, partitions)

    def read_every_upsert(self, table: Table) -> DataFrame:
        """Read all rows, including those superseded by later upserts, to avoid a shuffle."""
        return self._read_version(
            table, replace(self.version(table), has_upserts=False), after=0
        )

    def changes(self, source: Table, since_build_of: Table) -> ChangeSet:
        """Return the rows of ``source`` that the ``since_build_of`` table has not processed yet."""
        version = self.version(source)
        last_processed = self.version(since_build_of).built_from.get(str(source), 0)
        return ChangeSet(
            rows=self._read_version(source, version, after=last_processed),
            is_whole_table=last_processed == 0
            or version.last_replaced > last_processed,
            built_from={str(source): version.number},
        )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        allow_empty: bool = True,
        built_from: Mapping[str, int] | None = None,
    ) -> WriteResult:
        """Create or overwrite a table. ``df`` may be derived from the table it overwrites."""
        return self._write(table, df, "replace", allow_empty, built_from)

    def replace_partitions(
        self, table: Table, df: DataFrame, values: Collection
    ) -> WriteResult:
        """Atomically overwrite the partitions in ``values``, leaving the others untouched."""
        replaced = {f"{table.partition[0]}={value}" for value in values}
        return self._write(
            table, df, "replace", kept=self._partitions(table, but=replaced)
        )

    def append(
        self, table: Table, df: DataFrame, built_from: Mapping[str, int] | None = None
    ) -> WriteResult:
        """Atomically append rows to a table. An empty batch leaves no data files."""
        return self._write(table, df, "append", built_from=built_from)

    def append_unseen(self, table: Table, df: DataFrame) -> WriteResult:
        """Idempotently append rows whose key is not stored yet. Key comparison is null-safe."""
        if self.exists(table):
            existing_keys = self.read(table).select(struct(*table.key).alias("_stored"))
            df = df.join(
                existing_keys, struct(*table.key) == col("_stored"), "left_anti"
            )
        return self.append(table, df)

    def upsert(self, table: Table, df: DataFrame) -> WriteResult:
        """Upsert one row per key without rewriting existing files.

        Upserts are merged on read until the table is next compacted by :meth:`consolidate`.
        """
        return self._write(table, df, "upsert")

    def consolidate(self, table: Table) -> WriteResult:
        """Compact a table's many small writes into one without changing its rows."""
        return self.replace(
            table, self.read(table), built_from=self.version(table).built_from
        )

    def superseded(self, table: Table) -> list[str]:
        """List directories the table no longer references, for a retention policy to clean up.

        For a partially referenced write, only its overwritten partitions are listed. Writes that
        may still be in progress are excluded.
        """
        version, base, candidates = self.version(table), self.path(table), []
        partly_used = {
            folder.partition("/")[0] for folder in version.folders if "/" in folder
        }
        for write_dir in self._files.names(base):
            if write_dir in partly_used:
                names = self._files.names(f"{base}/{write_dir}")
                candidates += [f"{write_dir}/{name}" for name in names if "=" in name]
            elif (
                write_dir.startswith("write=")
                and _parse_version_number(write_dir) <= version.number
            ):
                candidates.append(write_dir)
        return [
            f"{base}/{folder}"
            for folder in sorted(set(candidates) - set(version.folders))
        ]

    def _version_file(self, table: Table, number: int) -> str:
        return f"{self.path(table)}/_versions/{number:08d}.json"

    def _partitions(self, table: Table, but: Collection[str]) -> list[str]:
        """List the table's current partition directories, excluding the partitions in ``but``."""
        paths = []
        for folder in self.version(table).folders:
            write_dir, _, partition = folder.partition("/")
            names = (
                [partition]
                if partition
                else self._files.names(f"{self.path(table)}/{write_dir}")
            )
            paths += [
                f"{write_dir}/{name}"
                for name in names
                if "=" in name and name not in but
            ]
        return sorted(paths)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        mode: Literal["replace", "append", "upsert"],
        allow_empty: bool = True,
        built_from: Mapping[str, int] | None = None,
        kept: Collection[str] = (),
    ) -> WriteResult:
        if table.streamed:
            raise ValueError(f"{table} is written by its stream alone")
        old = self.version(table)
        folder = f"write={old.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        row_count = self._write_folder(table, folder, df)
        if row_count == 0 and not allow_empty:
            raise EmptyOverwriteError(f"refusing to replace {table} with no rows")

        kept = list(kept) if mode == "replace" else old.folders
        added = [folder] if row_count else []
        new = TableVersion(
            number=old.number + 1,
            folders=kept + added,
            schema=df.schema.jsonValue(),
            last_replaced=old.number + 1 if mode == "replace" else old.last_replaced,
            has_upserts=bool(kept) and (old.has_upserts or mode == "upsert"),
            built_from=dict(built_from or {}),
        )
        if (
            added
            or mode == "replace"
            or old.number == 0
            or new.built_from != old.built_from
        ):
            self._files.publish_text(
                self._version_file(table, new.number), json.dumps(asdict(new))
            )
        log.info("%s: %s of %d rows", table, mode, row_count)
        return WriteResult(row_count, self._read_folders(table, added, df.schema))

    def _write_folder(self, table: Table, folder: str, df: DataFrame) -> int:
        observation = Observation()
        df = df.observe(observation, expr("count(*) AS row_count"))
        writer = df.write
        if table.partition:
            column, expression = table.partition
            writer = df.withColumn(column, expr(expression)).write.partitionBy(column)
        output_path = f"{self.path(table)}/{folder}"
        self._files.make_folder(output_path)
        writer.mode("append").parquet(output_path)
        row_count = observation.get["row_count"]
        self._files.release_folder(output_path, keep=row_count > 0)
        return row_count

    def _read_version(
        self,
        table: Table,
        version: TableVersion,
        after: int,
        partitions: Column | None = None,
    ) -> DataFrame:
        if table.schema:
            schema = StructType.fromDDL(table.schema)
        elif version.schema:
            schema = StructType.fromJson(version.schema)
        else:
            raise MissingTableError(f"{table} has not been written in {self.root}")
        folders = [
            name for name in version.folders if _parse_version_number(name) > after
        ]
        return self._read_folders(
            table, folders, schema, version.has_upserts, partitions
        )

    def _read_folders(
        self,
        table: Table,
        folders: list[str],
        schema: StructType,
        has_upserts: bool = False,
        partitions: Column | None = None,
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        base = self.path(table)
        reader = self.spark.read.schema(schema).option("basePath", base)
        df = reader.parquet(*(f"{base}/{name}" for name in folders))
        if partitions is not None:
            df = df.filter(partitions)
        if has_upserts and len(folders) > 1:
            latest_first = Window.partitionBy(*table.key).orderBy(desc("write"))
            ranked = repartition_by_key(df, table.key).withColumn(
                "_age", row_number().over(latest_first)
            )
            df = ranked.filter("_age = 1")
        return df.drop(*(set(df.columns) - set(schema.names)))
