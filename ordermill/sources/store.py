"""Parquet table store with atomic multi-table commits.

Spark's overwrite modes cannot update two tables atomically, lose existing data if a job fails
midway, and leave a stale partition if its replacement is empty. So each write uses a new folder,

    <table>/write_id=<name>/[<day column>=<day>/]part-*.parquet

and a small, atomically replaced manifest file lists the current folders.
"""

import json
import threading
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.frames import create_local_dataframe
from ordermill.sources.files import Folder
from ordermill.sources.scratch import scratch_folder

type Days = Collection[date | None]

WRITE_PREFIX = "write_id="

_MANIFEST_FILE = "_current.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMMIT_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Another job changed a table while this one was writing it."""


@dataclass(frozen=True)
class Table:
    """A stored table's name and optional date partition column."""

    name: str
    partition_by: str | None = None


def day_of_folder(folder: str) -> date | None:
    """Parse the partition date from a folder path; return None if it is null or absent."""
    partition_value = folder.partition("/")[2].partition("=")[2]
    return (
        None
        if partition_value in ("", _NULL_PARTITION)
        else date.fromisoformat(partition_value)
    )


class StoreView:
    """A point-in-time snapshot of a store's tables."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict) -> None:
        self.spark = spark
        self._root = root
        self.current = {section: dict(entries) for section, entries in manifest.items()}
        self._tables, self._batches = self.current["tables"], self.current["batches"]

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    def tables(self) -> list[Table]:
        """List the stored tables, sorted by name."""
        return [
            Table(name, self._tables[name]["partition_by"])
            for name in sorted(self._tables)
        ]

    def folders(self, table: Table) -> list[str]:
        """List the table's data folders, relative to its base path."""
        if table not in self:
            raise LookupError(f"{self._root} holds no table {table.name}")
        return self._tables[table.name]["folders"]

    def days(self, table: Table) -> set[date | None]:
        """Return the table's partition dates without scanning any data."""
        return {
            day_of_folder(folder) for folder in self.folders(table) if "/" in folder
        }

    def last_batch(self, stream_name: str) -> int:
        """Return the stream's last committed micro-batch ID, or -1 if there is none."""
        return self._batches.get(stream_name, -1)

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read a table. If it is partitioned by date, `days` selects the partitions to read."""
        folders = self._folders_without(
            table, () if days is None else self.days(table) - {*days}
        )
        schema = StructType.fromJson(self._tables[table.name]["schema"])
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        base_path = f"{self._root}/{table.name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _folders_without(self, table: Table, days: Days) -> list[str]:
        days = set(days)
        return [
            folder
            for folder in self.folders(table)
            if day_of_folder(folder) not in days
        ]


class Transaction(StoreView):
    """A set of writes that are committed atomically.

    Reads see the transaction's own writes. Each table may be written from a separate thread.
    """

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table's data and schema with `df`."""
        self._write(table, df, df.schema, kept=[])

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` with schema evolution: new columns are added and missing ones are null."""
        self.replace_days(table, df, ())

    def replace_days(self, table: Table, df: DataFrame, days: Days) -> None:
        """Drop the partitions for `days`, then append `df`. Other partitions keep their files."""
        if table not in self:
            self.replace(table, df)
            return
        metadata = self._tables[table.name]
        if metadata["partition_by"] != table.partition_by:
            raise ValueError(f"{table.name} is stored by {metadata['partition_by']}")
        schema = _merge_schemas(StructType.fromJson(metadata["schema"]), df.schema)
        self._write(table, df, schema, kept=self._folders_without(table, days))

    def record_batch(self, stream_name: str, batch_id: int) -> None:
        """Record the micro-batch ID in this transaction so that a replay can skip it."""
        self._batches[stream_name] = batch_id

    def _write(
        self, table: Table, df: DataFrame, schema: StructType, kept: list[str]
    ) -> None:
        write_folder = f"{WRITE_PREFIX}w{uuid4().hex}"
        partition_col = table.partition_by
        path = f"{self._root}/{table.name}/{write_folder}"
        if partition_col:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df.hint("rebalance", partition_col).write.partitionBy(
                partition_col
            ).parquet(path)
            added = [
                f"{write_folder}/{name}"
                for name in Folder(self.spark, path).names(f"{partition_col}=*")
            ]
        else:
            df.write.parquet(path)
            added = [write_folder]
        schema = schema.toNullable().jsonValue()
        self._tables[table.name] = {
            "schema": schema,
            "partition_by": partition_col,
            "folders": kept + added,
        }


class TableStore:
    """Tables under one root folder. Thread-safe, but only one application may write at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._folder = Folder(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "TableStore":
        """Create an empty temporary store in the shared folder, deleted on application exit."""
        return cls(spark, scratch_folder(spark, "store"))

    def view(self) -> StoreView:
        """Return a snapshot of the currently committed tables."""
        return StoreView(self.spark, self.root, self._current())

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.view().read(table, days)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df`, commit, and read it back."""
        with self.transaction() as transaction:
            transaction.replace(table, df)
        return transaction.read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically. Nothing is committed if it raises."""
        base_manifest = self._current()
        transaction = Transaction(self.spark, self.root, base_manifest)
        yield transaction
        if transaction.current == base_manifest:
            return
        with _COMMIT_LOCK:
            latest_manifest = self._current()
            for section, entries in transaction.current.items():
                for name, entry in entries.items():
                    if entry == base_manifest[section].get(name):
                        continue
                    if latest_manifest[section].get(name) != base_manifest[section].get(
                        name
                    ):
                        raise ConcurrentWriteError(f"another job changed {name}")
                    latest_manifest[section][name] = entry
            self._folder.replace_text(_MANIFEST_FILE, json.dumps(latest_manifest))

    def _current(self) -> dict:
        text = self._folder.read_text(_MANIFEST_FILE)
        return {"tables": {}, "batches": {}} if text is None else json.loads(text)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    for field in incoming.toNullable():
        if (
            field.name in existing.names
            and field.dataType != existing[field.name].dataType
        ):
            raise TypeError(
                f"{field.name} is stored as {existing[field.name].dataType.simpleString()}, "
                f"not {field.dataType.simpleString()}; rebuild the table to change its type"
            )
    return StructType(
        [*existing, *(field for field in incoming if field.name not in existing.names)]
    )
