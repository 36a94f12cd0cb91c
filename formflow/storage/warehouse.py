"""Partitioned Parquet tables with atomic multi-table commits.

A file's registry row, staged sheets and facts live in different tables, and Spark has no multi-table transactions.
Each job therefore writes to new directories and then publishes one small commit file that lists every table's
partitions. A table consists only of its listed partitions, so readers never see partial writes.

    <location>/<table>/batch=<commit>/write=<id>/bucket=<key bucket>/part-*.parquet
    <location>/_commits/<version>.json

Updates and deletes are copy-on-write: the affected partitions are rewritten without the old rows. Files are never
overwritten or removed. A plain directory of ``<table>.parquet`` files is read as a warehouse with no commits.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from copy import deepcopy
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formflow.operators.joins import is_small, prefilter_for_join
from formflow.schemas import (
    STRING_PARTITION_KEYS,
    FILE_ID_COLUMNS,
    PARTITION_KEYS,
    TABLE_SCHEMAS,
)
from formflow.storage import filesystem
from formflow.storage.partitions import (
    DEFAULT_BUCKETS,
    UNBUCKETED,
    PartitionFolder,
    bucket_id,
    read_partitions,
    write_partitions,
)
from formflow.storage.scratch import new_scratch_path
from formflow.storage.sieve import split_by_key_match
from formflow.storage.statuses import with_latest_status

# A task that writes fewer buckets than this limit keeps one file open per bucket and avoids a sort.
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits first. No changes were applied; refresh the warehouse and retry."""


@dataclass(frozen=True)
class TableChange:
    """A change to one table within a commit.

    Set ``bulk`` when the rows make up most of their tasks' input. Each task then has enough data to write its own
    files, so the shuffle by bucket is skipped unless the DataFrame is small.
    """

    table: str
    rows: DataFrame
    mode: Literal["append", "upsert", "delete", "keep", "replace"]
    keys: Sequence[str] = ()
    bulk: bool = False


def append(table: str, df: DataFrame, bulk: bool = False) -> TableChange:
    """Return a change that appends rows to the table."""
    return TableChange(table, df, "append", bulk=bulk)


def upsert(table: str, df: DataFrame, key_columns: Sequence[str]) -> TableChange:
    """Return a change that inserts rows, replacing existing rows with the same keys."""
    return TableChange(table, df, "upsert", key_columns)


def delete(table: str, keys_df: DataFrame) -> TableChange:
    """Return a change that deletes existing rows matching a row of ``keys_df``."""
    return TableChange(table, keys_df, "delete", keys_df.columns)


def reinsert(table: str, df: DataFrame, bulk: bool = False) -> TableChange:
    """Return a change that restores rows deleted in the same commit. They are not counted as added."""
    return TableChange(table, df, "keep", bulk=bulk)


def replace(table: str, df: DataFrame, bulk: bool = False) -> TableChange:
    """Return a change that replaces the table's entire contents."""
    return TableChange(table, df, "replace", bulk=bulk)


class JobCheckpoint(NamedTuple):
    """A small JSON value, committed with a job's changes, that records where its next run should resume."""

    name: str
    value: object


class MicroBatch(NamedTuple):
    """Identifies a stream's micro-batch so that replays can be detected."""

    stream_id: str
    batch_id: int


@dataclass(frozen=True)
class Commit:
    """The rows that one commit added to each table."""

    warehouse: Warehouse
    paths: Mapping[str, Sequence[str]]
    row_counts: Mapping[str, int]

    def rows(self, table: str) -> DataFrame:
        return self.warehouse.scan(
            table, map(PartitionFolder.at, self.paths.get(table, []))
        ).drop("batch", "bucket")


class Warehouse:
    """A snapshot of the tables at one location, as of this object's creation, last refresh or last commit.

    ``archive_location`` stores the original files separately from the tables, for example in cheaper storage.
    """

    def __init__(
        self, spark: SparkSession, location: str, archive_location: str | None = None
    ):
        self.spark = spark
        self.location = filesystem.qualify_path(spark, str(location))
        self.archive_location = filesystem.qualify_path(
            spark, str(archive_location or f"{location}/archive")
        )
        filesystem.warn_unless_exclusive(self.location)
        self.refresh()

    @classmethod
    def starting_from(
        cls,
        spark: SparkSession,
        source_path: str,
        tables: Iterable[str],
        location: str | None = None,
    ) -> Warehouse:
        """Create a shallow clone of the given tables at ``source_path``, without copying or modifying their data.

        ``location`` defaults to a new path under the shared scratch root. If it already contains a warehouse,
        that warehouse is opened unchanged. A plain Parquet table is bucketed when its rows are first modified.
        """
        warehouse, tables = cls(
            spark, location or new_scratch_path(spark, "warehouse")
        ), list(tables)
        if not warehouse.version:
            source = Warehouse(spark, source_path)
            paths_by_table = {
                table: source._paths(table, must_exist=True) for table in tables
            }
            for table, child_table in {
                "file_registry": "file_status",
                "staged_sheets": "staged_items",
            }.items():
                paths_by_table[child_table] = (
                    source._paths(child_table) if table in tables else []
                )
            warehouse._publish(
                source._state | {"folders": paths_by_table, "progress": {}}
            )
        return warehouse

    def refresh(self) -> None:
        """Load the latest commit to pick up changes from other jobs."""
        self.version = self._latest_version()
        self._state = {
            "batch": 0,
            "folders": {},
            "schemas": {},
            "progress": {},
            "buckets": DEFAULT_BUCKETS,
        }
        if self.version:
            self._state = json.loads(
                filesystem.read_text(self.spark, self._commit_file(self.version))
            )

    @property
    def batch(self) -> int:
        """The batch number of the latest commit. A cloned warehouse continues its source's numbering."""
        return self._state["batch"]

    def progress(self, name: str, default=None):
        return self._state["progress"].get(name, default)

    def has_committed(self, micro_batch: MicroBatch) -> bool:
        return self.progress(micro_batch.stream_id, -1) >= micro_batch.batch_id

    def holds(self, *tables: str, after: int | None = None) -> bool:
        """Return whether any of the tables has a partition, optionally newer than batch ``after``. Reads no data."""
        return any(self._folders(table, after) for table in tables)

    def read(
        self,
        table: str,
        must_exist: bool = False,
        touching: DataFrame | None = None,
        after: int | None = None,
    ) -> DataFrame:
        """Read a table, which may still be empty. The registry is returned with each file's latest status.

        ``touching`` prunes the read to the buckets of the given keys; rows that match no key may be omitted.
        ``after`` limits the read to rows written or rewritten after that batch.
        """
        self._paths(table, must_exist)
        df = self._pruned(table, touching, after).drop("batch", "bucket")
        df = (
            df
            if touching is None
            else prefilter_for_join(df, touching, touching.columns)
        )
        if table != "file_registry" or not self.holds("file_status"):
            return df
        file_keys_df = (
            df.select("hash") if touching is None and after is not None else touching
        )
        file_keys_df = (
            None
            if file_keys_df is None
            else file_keys_df.withColumnRenamed("id", "file_id")
        )
        return with_latest_status(df, self.read("file_status", touching=file_keys_df))

    def scan(self, table: str, partitions: Iterable[PartitionFolder]) -> DataFrame:
        """Read the given partitions of a table, including the ``batch`` and ``bucket`` columns."""
        return read_partitions(self.spark, self._schema(table), partitions)

    def commit(
        self,
        *changes: TableChange | JobCheckpoint,
        micro_batch: MicroBatch | None = None,
    ) -> Commit:
        """Write the tables in parallel, then publish all changes atomically."""
        state = deepcopy(self._state)
        changes_by_table = {}
        for change in filter(None, [*changes, micro_batch]):
            if isinstance(change, TableChange):
                changes_by_table.setdefault(change.table, []).append(change)
                if change.table not in TABLE_SCHEMAS and change.mode != "delete":
                    state["schemas"].setdefault(
                        change.table, change.rows.schema.toNullable().toDDL()
                    )
            else:
                state["progress"].update([change])
        # Leave this set: resetting it between planning and execution of another job's write would fail that write.
        if self.spark.conf.get(_MAX_FILE_WRITERS_CONF) == "0":
            self.spark.conf.set(_MAX_FILE_WRITERS_CONF, 2 * DEFAULT_BUCKETS)
        with ThreadPoolExecutor(max(len(changes_by_table), 1)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._apply), *args)
                for args in changes_by_table.items()
            ]

        added_paths, row_counts = {}, {}
        for table, future in zip(changes_by_table, futures):
            retained_paths, added_paths[table], row_counts[table] = future.result()
            if retained_paths + added_paths[table] != self._paths(table):
                state["folders"][table] = retained_paths + added_paths[table]
        if state != self._state:
            self._publish(state)
        return Commit(self, added_paths, row_counts)

    def write(self, change: TableChange) -> tuple[list[str], int]:
        """Write a change's rows to new, uncommitted partitions and return their paths and the row count."""
        table, df = change.table, change.rows
        if table in TABLE_SCHEMAS or table in self._state["schemas"]:
            df = df.to(StructType.fromDDL(self._schema(table)))
        is_bucketed = table in (
            PARTITION_KEYS if change.mode == "replace" else STRING_PARTITION_KEYS
        )
        bucket_col = bucket_id(table, self._state["buckets"]) if is_bucketed else None
        base_path = (
            self.archive_location if table == "archive" else f"{self.location}/{table}"
        )
        rebalance = not change.bulk or is_small(df)
        return write_partitions(
            table,
            df,
            f"{base_path}/batch={self.batch + 1}/write=w{uuid.uuid4().hex}",
            bucket_col,
            rebalance,
        )

    def compact(self, *tables: str, after: int | None = None) -> None:
        """Compact the partitions left by many small commits, optionally only those newer than batch ``after``."""
        paths_by_table = {
            table: self._rewritten(table, set(self._folders(table, after)))
            for table in tables
        }
        self._publish(
            self._state | {"folders": self._state["folders"] | paths_by_table}
        )

    def rebucket(self, num_buckets: int) -> None:
        """Rewrite all tables that have a partition key into ``num_buckets`` buckets.

        Choose a count high enough that a single bucket of the largest table is quick to rewrite.
        """
        self._state["buckets"] = num_buckets
        try:
            self.compact(*PARTITION_KEYS)
        finally:
            self.refresh()

    def _apply(
        self, table: str, changes: list[TableChange]
    ) -> tuple[list[str], list[str], int]:
        """Write a table's changes and return the paths of retained rows, the paths of added rows, and the count added."""
        added_paths = []
        row_count = 0
        delete_key_dfs = [change.rows for change in changes if change.mode == "delete"]
        reinserted_paths = [
            path
            for change in changes
            if change.mode == "keep"
            for path in self.write(change)[0]
        ]
        for change in (
            change for change in changes if change.mode not in ("delete", "keep")
        ):
            paths, count = self.write(change)
            added_paths = added_paths + paths
            row_count = row_count + count
            if paths and change.keys and self.holds(table):
                delete_key_dfs.append(
                    self.scan(table, map(PartitionFolder.at, paths)).select(
                        *change.keys
                    )
                )
        is_replaced = any(change.mode == "replace" for change in changes)
        retained_paths = (
            self._without(table, delete_key_dfs)
            if self.holds(table) and not is_replaced
            else []
        )
        return retained_paths + reinserted_paths, added_paths, row_count

    def _without(self, table: str, delete_key_dfs: list[DataFrame]) -> list[str]:
        """Rewrite the affected partitions without the given keys and return all of the table's resulting paths."""
        matches = set()
        for keys_df in delete_key_dfs:
            matched_df = split_by_key_match(
                self._pruned(table, keys_df), keys_df
            ).touched
            matches.update(matched_df.select("batch", "bucket").distinct().collect())
        partitions = self._folders(table)
        bucket_ids = {bucket for _, bucket in matches} - {UNBUCKETED}
        stale_partitions = {
            p
            for p in partitions
            if p.bucket in bucket_ids or (p.batch, p.bucket) in matches
        }
        return self._rewritten(table, stale_partitions, delete_key_dfs)

    def _rewritten(
        self,
        table: str,
        stale_partitions: set[PartitionFolder],
        delete_key_dfs: Sequence[DataFrame] = (),
    ) -> list[str]:
        unchanged_paths = [
            p.path for p in self._folders(table) if p not in stale_partitions
        ]
        if not stale_partitions:
            return unchanged_paths
        df = self.scan(table, stale_partitions).drop("batch", "bucket")
        for keys_df in delete_key_dfs:
            df = split_by_key_match(df, keys_df).untouched
        df = (
            df
            if table in PARTITION_KEYS or len(stale_partitions) == 1
            else df.hint("rebalance")
        )
        return (
            unchanged_paths
            + self.write(replace(table, df, bulk=bool(delete_key_dfs)))[0]
        )

    def _pruned(
        self, table: str, touching: DataFrame | None, after: int | None = None
    ) -> DataFrame:
        """Scan only partitions that may contain the keys. Filter on their file ID range, if any, to skip old files."""
        partitions, key_columns = self._folders(table, after), (
            [] if touching is None else touching.columns
        )
        conditions = [] if after is None else [f"batch > {after}"]
        has_partition_key = PARTITION_KEYS.get(table) in key_columns
        id_column = next(
            (name for name in key_columns if name in FILE_ID_COLUMNS), None
        )
        if (has_partition_key or id_column) and len(partitions) > 1:
            bucket_col = (
                bucket_id(table, self._state["buckets"])
                if has_partition_key
                else F.lit(UNBUCKETED)
            )
            id_bounds = (
                F.expr(f"{agg_func}({id_column or 'NULL'})")
                for agg_func in ("min", "max")
            )
            bucket_ids, min_id, max_id = touching.agg(
                F.sort_array(F.collect_set(bucket_col)), *id_bounds
            ).first()
            # Spark prunes partitions only after listing them, so filter the paths up front.
            partitions = [
                p
                for p in partitions
                if bucket_ids
                and (not has_partition_key or p.bucket in (UNBUCKETED, *bucket_ids))
            ]
            conditions += (
                [f"bucket IN {(UNBUCKETED, *bucket_ids)}"]
                if has_partition_key and bucket_ids
                else []
            )
            conditions += (
                [] if min_id is None else [f"{id_column} BETWEEN {min_id} AND {max_id}"]
            )
        return self.scan(table, partitions).filter(" AND ".join(conditions) or "true")

    def _schema(self, table: str) -> str:
        schema = TABLE_SCHEMAS.get(table) or self._state["schemas"].get(table)
        if not schema:
            raise KeyError(f"No table named {table!r} in {self.location}")
        return schema

    def _folders(self, table: str, after: int | None = None) -> list[PartitionFolder]:
        return [
            p
            for p in map(PartitionFolder.at, self._paths(table))
            if after is None or p.batch > after
        ]

    def _paths(self, table: str, must_exist: bool = False) -> list[str]:
        if table in self._state["folders"]:
            return self._state["folders"][table]
        if filesystem.exists(
            self.spark, parquet_path := f"{self.location}/{table}.parquet"
        ):
            return [parquet_path]
        if must_exist and not self.version:
            raise FileNotFoundError(
                f"{self.location} is not a warehouse and has no {table}.parquet"
            )
        return []

    def _commit_file(self, version: int) -> str:
        return f"{self.location}/_commits/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _publish(self, state: dict) -> None:
        state = state | {"batch": state["batch"] + 1}
        try:
            filesystem.create_text_file(
                self.spark, self._commit_file(self.version + 1), json.dumps(state)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} has moved past version {self.version}"
            ) from error
        self.version += 1
        self._state = state
