"""A table store that commits all of a job's output tables atomically.

Spark's overwrite mode deletes a table before rewriting it, and covers only one table. Here each write
goes to a new directory, and a versioned JSON manifest then lists the current directories. If a job fails
before committing its manifest, the previous tables remain current. Data is never deleted.

CSV and JSON tables are exports for tools that cannot read a manifest. After the commit, each export is moved
to a fixed directory named after the table, which holds only that version. The previous version is archived.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendlens.sources import formats, scratch
from spendlens.sources.files import Folder

_MANIFESTS = "_manifests"
_UNRELEASED = "_unreleased"
_ARCHIVE = "_archive"
_FIXED_PATHS = "fixed_paths"
_PARTITION = "part"
_TIER_BITS = 3


class MissingTableError(LookupError):
    """Raised when a required table has not been written by an upstream job."""


class Snapshot:
    """A read-only view of the tables and metadata in one manifest."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict[str, dict]):
        self.spark = spark
        self.folder = folder
        self.manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self.manifest["tables"]

    def names(self) -> list[str]:
        """Return all table names in sorted order."""
        return sorted(self.manifest["tables"])

    def locations(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a table's current data directories, optionally filtered by partition."""
        return [
            self.folder / (name if self._is_released(path) else path)
            for path in self.folders(name, partitions)
        ]

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> dict[str, str | None]:
        """Map each directory a table was written to to its partition. The paths change with every write."""
        folders = self._entry(name)["folders"] if name in self else {}
        return {
            path: part
            for path, part in folders.items()
            if partitions is None or part in partitions
        }

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or selected partitions, using the schema it was written with."""
        file_format = self._entry(name)["format"]
        return formats.read(
            self.spark,
            self.locations(name, partitions),
            file_format,
            self._schema(name),
        )

    def read_optional(
        self, name: str, partitions: Collection[str] | None = None
    ) -> DataFrame | None:
        """Like ``read``, but return None if the table does not exist."""
        return self.read(name, partitions) if name in self else None

    def note(self, key: str, default: Any = None) -> Any:
        """Return a metadata value committed with the tables, such as a job's progress."""
        return self.manifest["notes"].get(key, default)

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise MissingTableError(
                f"{self.folder.path} holds no table {name}; run the job that writes it first"
            )
        return self.manifest["tables"][name]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def _is_released(self, path: str) -> bool:
        return path.startswith(_UNRELEASED) and not self.folder.has(path)


class WriteTransaction(Snapshot):
    """Uncommitted changes to a store. Different tables may be written from different threads."""

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Make ``frame`` the whole table, and return it as read back. Read CSV and JSON anew after publishing."""
        path = self._new_path(
            name if file_format == "parquet" else f"{_UNRELEASED}/{name}"
        )
        formats.create_writer(df, file_format).save(self.folder / path)
        self._record(name, df.schema, file_format, {path: None})
        return self.read(name)

    def append(
        self,
        name: str,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows to a Parquet table, keeping its directory count logarithmic in its size.

        Compaction is tiered by row count: eight directories in a tier are merged into one, so a row is rewritten
        only a few times. For merge-on-read tables, ``merge_fn`` combines the versions of each key during compaction.
        """
        path = self._new_path(name)
        formats.create_writer(df, "parquet").save(self.folder / path)
        row_count = formats.read(
            self.spark, [self.folder / path], "parquet", df.schema
        ).count()
        tier = f"tier {(row_count.bit_length() - 1) // _TIER_BITS}"
        self._record(
            name,
            df.schema,
            "parquet",
            self.folders(name) | ({path: tier} if row_count else {}),
        )
        if len(self.folders(name, [tier])) >= 2**_TIER_BITS:
            tier_df = self.read(name, [tier])
            other_tiers = {
                folder: part
                for folder, part in self.folders(name).items()
                if part != tier
            }
            self._record(name, df.schema, "parquet", other_tiers)
            self.append(
                name,
                merge_fn(tier_df) if merge_fn else tier_df.hint("rebalance"),
                merge_fn,
            )

    def write_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_col: Column,
        replacing: Collection[str] = (),
        order: Sequence[str] = (),
    ) -> None:
        """Append rows to a partitioned Parquet table, after clearing the partitions in ``replacing``.

        ``partition_col`` must produce path-safe values, such as months or numbers. Each file is sorted by ``order``.
        """
        path = self._new_path(name)
        sorted_df = df.withColumn(_PARTITION, partition_col).sortWithinPartitions(
            _PARTITION, *order
        )
        formats.create_writer(sorted_df, "parquet").partitionBy(_PARTITION).save(
            self.folder / path
        )
        prefix = f"{_PARTITION}="
        partition_dirs = self.folder.names(f"{path}/{prefix}*")
        new_folders = {
            f"{path}/{dirname}": dirname.removeprefix(prefix)
            for dirname in partition_dirs
        }
        retained_folders = {
            folder: part
            for folder, part in self.folders(name).items()
            if part not in replacing
        }
        self._record(name, df.schema, "parquet", retained_folders | new_folders)

    def adopt(
        self,
        name: str,
        source: str,
        partitions: Collection[str] | None = None,
        columns: Collection[str] | None = None,
    ) -> None:
        """Add the Parquet table ``source``, or selected partitions and columns, to a table without copying files."""
        schema = StructType(
            [
                field
                for field in self._schema(source)
                if columns is None or field.name in columns
            ]
        )
        self._record(
            name,
            schema,
            "parquet",
            self.folders(name) | self.folders(source, partitions),
        )

    def withdraw(self, *names: str) -> None:
        """Drop tables from the manifest if they exist, leaving their data files in place."""
        for name in names:
            self.manifest["tables"].pop(name, None)

    def set_note(self, key: str, value: Any) -> None:
        """Set a small JSON metadata value to be committed with the tables."""
        self.manifest["notes"][key] = value

    def _record(
        self,
        name: str,
        schema: StructType,
        file_format: str,
        folders: dict[str, str | None],
    ) -> None:
        self.manifest["tables"][name] = {
            "format": file_format,
            "folders": folders,
            "schema": schema.jsonValue(),
        }

    @staticmethod
    def _new_path(name: str) -> str:
        return f"{name}/{uuid.uuid4().hex}"


class Store(Snapshot):
    """The latest committed snapshot of an output directory. Supports one writer process at a time."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, Folder(spark, path), {"tables": {}, "notes": {}})
        self.version = 0
        if latest_manifest := next(self.folder.names(f"{_MANIFESTS}/*.json"), None):
            self.version = int(latest_manifest.removesuffix(".json"))
            self.manifest = json.loads(
                self.folder.read_text(f"{_MANIFESTS}/{latest_manifest}")
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str | None = None) -> Store:
        """Open the store at ``path``, defaulting to a new, empty store in the cluster's shared scratch directory."""
        return cls(spark, path or scratch.new_folder(spark, "store"))

    @contextmanager
    def publish(self) -> Iterator[WriteTransaction]:
        """Yield a write transaction and commit it atomically if the block exits without an error."""
        txn = WriteTransaction(self.spark, self.folder, copy.deepcopy(self.manifest))
        yield txn
        exported_tables = (
            name
            for name, entry in txn.manifest["tables"].items()
            if entry["format"] != "parquet"
        )
        txn.set_note(
            _FIXED_PATHS, sorted({*exported_tables, *txn.note(_FIXED_PATHS, [])})
        )
        self.folder.create_text(
            f"{_MANIFESTS}/{self.version + 1:010d}.json", json.dumps(txn.manifest)
        )
        self.manifest = txn.manifest
        self.version += 1
        self.release()

    def run(self, job: Callable[..., Any], *inputs: Any, **options: Any) -> Store:
        """Call ``job`` with ``inputs`` followed by a write transaction, commit it, and return this store."""
        with self.publish() as txn:
            job(*inputs, txn, **options)
        return self

    def release(self) -> None:
        """Sync the fixed export paths with the manifest. Idempotent and safe to retry after an interruption."""
        for name in self.note(_FIXED_PATHS, []):
            pending = [
                path
                for path in self.folders(name)
                if path.startswith(_UNRELEASED) and self.folder.has(path)
            ]
            if (pending or name not in self) and self.folder.has(name):
                self.folder.move(name, f"{_ARCHIVE}/{name}/before-{self.version:010d}")
            for path in pending:
                self.folder.move(path, name)
