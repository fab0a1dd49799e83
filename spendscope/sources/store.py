"""A table store with atomic multi-table commits.

Overwriting Parquet in place deletes the old table before the new one exists, and cannot replace
two tables atomically. Instead, a job writes to new subfolders of ``data/`` and then commits by
adding a manifest to ``releases/`` that lists the folders of every table. Readers use the latest
manifest. An interrupted run publishes nothing, and no data is ever deleted.

A store supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendscope.sources.files import HadoopFolder
from spendscope.workspace import new_workspace_path, parts_side_by_side

_PART_COLUMN = "part"
_log = logging.getLogger(__name__)


class Release:
    """A snapshot of a store's tables, with metadata from the writing job in ``notes``."""

    def __init__(self, spark: SparkSession, folder: HadoopFolder, number: int) -> None:
        self.number = number
        self.notes: dict = {}
        self._spark = spark
        self._folder = folder
        self._tables: dict[str, dict] = {}

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def tables(self) -> list[str]:
        """The sorted table names."""
        return sorted(self._tables)

    def paths(self, table: str, parts: Iterable | None = None) -> list[str]:
        """Return a table's Parquet folders, optionally only for the non-empty ``parts``."""
        return [self._folder.path(path) for path in self._parts(table, parts).values()]

    def read(self, table: str, parts: Iterable | None = None) -> DataFrame:
        """Read a table, scanning only the partitions in ``parts`` if given."""
        paths = self.paths(table, parts)
        schema = StructType.fromJson(self._tables[table]["schema"])
        return self._spark.read.schema(schema).parquet(*paths)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace a table, and return it read back from storage."""
        self._record(table, df.schema, {"all": self._store(table, df)})
        return self.read(table)

    def write_parts(
        self, table: str, df: DataFrame, by: Column, replacing: Collection | None = None
    ) -> None:
        """Write a table partitioned by ``by``, a low-cardinality column of plain words or numbers.

        If ``replacing`` is given, overwrite only those partitions and keep the others.
        """
        parts = {}
        if replacing is not None:
            dropped = self._parts(table, replacing)
            parts = {
                name: path
                for name, path in self._parts(table).items()
                if name not in dropped
            }
        with parts_side_by_side(df.sparkSession):
            output_path = self._store(
                table, df.withColumn(_PART_COLUMN, by), _PART_COLUMN
            )
        for name in self._folder.names_in(output_path):
            parts[name.removeprefix(f"{_PART_COLUMN}=")] = f"{output_path}/{name}"
        self._record(table, df.schema, parts)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` as a new partition, and return that partition read back from storage."""
        parts = self._parts(table) if table in self else {}
        name = f"{self.number}-{len(parts)}"
        self._record(table, df.schema, {**parts, name: self._store(table, df)})
        return self.read(table, [name])

    def define(
        self, table: str, of: str, parts: Iterable | None, columns: Sequence[str]
    ) -> None:
        """Define ``table`` as a zero-copy view of selected partitions and columns of ``of``."""
        schema = StructType.fromJson(self._tables[of]["schema"])
        self._record(
            table,
            StructType([schema[name] for name in columns]),
            self._parts(of, parts),
        )

    def step(
        self, name: str, depends_on: Sequence, build: Callable[[], object]
    ) -> None:
        """Run ``build`` as a resumable step.

        If an interrupted run already completed this step with the same ``depends_on``, skip
        ``build`` and restore the tables written up to that point.
        """
        dependency_hash = hashlib.sha256(repr(list(depends_on)).encode()).hexdigest()[
            :16
        ]
        progress_path = f"progress/{self.number}-{dependency_hash}-{name}.json"
        if self._folder.exists(progress_path):
            self.load(progress_path)
        else:
            build()
            self.save(progress_path)

    def load(self, manifest_path: str) -> None:
        """Load the table metadata and notes from a manifest written by `save`."""
        manifest = json.loads(self._folder.read_text(manifest_path))
        self._tables, self.notes = manifest["tables"], manifest["notes"]

    def save(self, manifest_path: str) -> None:
        """Atomically write the table metadata and notes to a manifest."""
        manifest = json.dumps({"tables": self._tables, "notes": self.notes})
        self._folder.create_text(
            manifest_path, manifest, draft=f"_draft-{uuid.uuid4().hex}"
        )

    def _parts(self, table: str, names: Iterable | None = None) -> dict[str, str]:
        if table not in self:
            raise KeyError(f"{self._folder.root} holds no table named {table}")
        parts = self._tables[table]["parts"]
        selected = parts if names is None else {str(name) for name in names}
        return {name: path for name, path in parts.items() if name in selected}

    def _store(self, table: str, df: DataFrame, *partition_by: str) -> str:
        path = f"data/{table}/{self.number}-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(self._folder.path(path))
        return path

    def _record(self, table: str, schema: StructType, parts: dict[str, str]) -> None:
        self._tables[table] = {"schema": schema.jsonValue(), "parts": parts}


def resolve_output_folder(spark: SparkSession, path: str | None) -> str:
    """Return ``path`` if given; otherwise log and return a new path in the shared workspace."""
    if path:
        return path
    folder = new_workspace_path(spark, "output")
    _log.warning("No output folder was given, so the output goes to %s", folder)
    return folder


class TableStore:
    """Versioned tables under ``root``, which defaults to a new path from `resolve_output_folder`."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = HadoopFolder(spark, resolve_output_folder(spark, root))

    def latest(self) -> Release:
        """Return the latest release. Use a single release for consistent reads across tables."""
        manifest_name = self.folder.last_match("releases/*.json")
        if manifest_name is None:
            return Release(self.spark, self.folder, 0)
        release = Release(
            self.spark, self.folder, int(manifest_name.removesuffix(".json"))
        )
        release.load(f"releases/{manifest_name}")
        return release

    def read(self, table: str, parts: Iterable | None = None) -> DataFrame:
        """Read a table from the latest release."""
        return self.latest().read(table, parts)

    @contextmanager
    def publish(self) -> Iterator[Release]:
        """Yield the next release, initialized with the current tables, and commit it on success."""
        release = self.latest()
        release.number += 1
        yield release
        release.save(f"releases/{release.number:010d}.json")
