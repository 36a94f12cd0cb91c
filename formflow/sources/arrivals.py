"""Read inbox arrivals between two timestamps, as a batch or as a stream that uses the timestamps as offsets.

Listing tasks emit only the objects whose change time in the store is after the start timestamp. Change times alone
are unreliable: an upload can become visible long after it began, and an entire folder can be moved in. Each task
therefore also emits one digest of the older objects per path shard. By comparing these with the digests from the
previous listing, a consumer can confirm that nothing else has changed or identify the shards to rescan.
"""

from __future__ import annotations

import hashlib
import math
import time
import zlib
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from formflow.sources.inbox import (
    LISTING_SCHEMA,
    to_record_batches,
    resolve_inbox_root,
    list_store,
)
from formflow.sources.stores import PAGE, FileEntry, ListingPartition, Store, get_store
from formflow.sources.tables import task_count
from formflow.storage.scratch import ScratchDirectory

NUM_SHARDS = 256
# A row with a null path holds the digest of older objects. Digests within a shard are combined with XOR.
ARRIVALS_SCHEMA = pa.schema(
    [*LISTING_SCHEMA, ("shard", pa.int32()), ("digest", pa.int64())]
)

# Stream partition planning limits: the maximum number of probe listings, and the item count at which a probe aborts.
_PROBES, _PROBE_ITEMS = 16, 12_000


def now_micros() -> int:
    return time.time_ns() // 1000


def shard_id(path_col: str) -> Column:
    return F.crc32(F.col(path_col).cast("binary")) % NUM_SHARDS


def read_arrivals(
    spark: SparkSession,
    inbox: str,
    after: int | None,
    until: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """List the objects changed since ``after`` (all if None), with digests covering every object up to ``until``."""
    return list_store(
        spark,
        get_store(resolve_inbox_root(spark, inbox)),
        scratch,
        partial(_build_arrival_rows, after, until),
        ARRIVALS_SCHEMA,
    )


def watch_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the same rows as ``read_arrivals``. Each micro-batch starts at the previous batch's end timestamp."""
    spark.dataSource.register(InboxSource)
    return spark.readStream.format(InboxSource.name()).load(
        root=resolve_inbox_root(spark, inbox), tasks=task_count(spark)
    )


class InboxSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "formflow_inbox"

    def schema(self) -> StructType:
        return from_arrow_schema(ARRIVALS_SCHEMA, prefer_timestamp_ntz=True)

    def streamReader(self, schema: StructType) -> InboxReader:
        return InboxReader(get_store(self.options["root"]), int(self.options["tasks"]))


class InboxReader(DataSourceStreamReader):
    def __init__(self, store: Store, tasks: int):
        self._store, self._tasks = store, tasks

    def initialOffset(self) -> dict:
        return {"moment": None}

    def latestOffset(self) -> dict:
        return {"moment": now_micros()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Probe the store's top levels, then distribute the files found and the remaining listings across tasks."""
        pending, parts, entries = deque([ListingPartition()]), [], []
        for part in (pending.popleft() for _ in range(_PROBES) if pending):
            items = (
                list(islice(self._store.walk(part, PAGE), _PROBE_ITEMS))
                if part.share is None
                else None
            )
            if items is None or len(items) == _PROBE_ITEMS:
                parts.append(part)
            else:
                pending.extend(
                    item for item in items if isinstance(item, ListingPartition)
                )
                entries.extend(item for item in items if isinstance(item, FileEntry))
        parts += pending
        num_tasks = max(min(self._tasks, len(parts)), 1)
        splits = (
            (start["moment"], end["moment"], entries[i::num_tasks], parts[i::num_tasks])
            for i in range(num_tasks)
        )
        return list(map(InputPartition, splits))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        after, until, entries, parts = partition.value
        listings = (self._store.walk(part, math.inf) for part in parts)
        yield from to_record_batches(
            _build_arrival_rows(after, until, chain(entries, *listings)),
            ARRIVALS_SCHEMA,
        )


def _build_arrival_rows(
    after: int | None, until: int, entries: Iterable[FileEntry]
) -> Iterator[tuple]:
    shard_digests = defaultdict(int)
    for *metadata, changed_at in entries:
        shard = zlib.crc32(metadata[0].encode()) % NUM_SHARDS
        digest = int.from_bytes(
            hashlib.blake2b(repr(metadata).encode(), digest_size=8).digest(),
            signed=True,
        )
        if after is None or changed_at > after:
            # Objects that arrive mid-listing are emitted immediately but only count toward the next listing's digests.
            yield *metadata, shard, digest * (changed_at <= until)
        else:
            shard_digests[shard] ^= digest
    yield from (
        (None, None, None, shard, digest) for shard, digest in shard_digests.items()
    )
