"""Read a directory tree or bucket of uploads as a DataFrame.

Spark's ``binaryFile`` source skips empty files and names that start with ``_`` or ``.``, never
rereads a path that was overwritten, and collects the entire listing on the driver. Every upload
must be ingested, so executors list the store directly and the listing stays a DataFrame.
It can be filtered or joined before any content is fetched.

Files too large to inline in a row are never fetched. They get a ``location`` that parsers read from on demand.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial, reduce
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from formflow.functions import files
from formflow.session import FILE_BATCH_BYTES
from formflow.sources.stores import (
    FileEntry,
    ListingPartition,
    Store,
    arrow_filesystem,
    get_store,
)
from formflow.sources.tables import task_count, max_inline_file_bytes
from formflow.storage import filesystem
from formflow.storage.scratch import ScratchDirectory

LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)
LISTING_COLUMNS = LISTING_SCHEMA.names
# After listing this many objects in one partition, a task defers the remainder to other tasks.
MAX_ENTRIES_PER_WALK = 50_000

# Maps the file entries listed by one task to output rows.
EntryMapper = Callable[[Iterator[FileEntry]], Iterable[tuple]]

_ENTRIES_PER_BATCH = 10_000
_PARALLEL_FETCHES = 16


def list_inbox(
    spark: SparkSession, inbox: str, scratch: ScratchDirectory | None = None
) -> DataFrame:
    """List the relative ``file_path``, ``size_bytes`` and ``modified_at`` (UTC) of every object under ``inbox``."""
    return list_store(
        spark,
        get_store(resolve_inbox_root(spark, inbox)),
        scratch or ScratchDirectory(spark),
    )


def list_store(
    spark: SparkSession,
    store: Store,
    scratch: ScratchDirectory,
    shape: EntryMapper = lambda entries: (entry[:3] for entry in entries),
    schema: pa.Schema = LISTING_SCHEMA,
    budget: int = MAX_ENTRIES_PER_WALK,
) -> DataFrame:
    """List a store iteratively. Only pending partitions are redistributed; listed rows are never shuffled."""
    walk = partial(
        _walk_partitions,
        store,
        budget,
        shape,
        walk_schema := schema.append(pa.field("part", pa.string())),
    )
    pending_df = spark.range(1, numPartitions=1).select(
        F.lit(json.dumps(ListingPartition())).alias("part")
    )
    result_dfs = []
    pending_count = 1
    while pending_count:
        listed_df = pending_df.mapInArrow(
            walk, from_arrow_schema(walk_schema, prefer_timestamp_ntz=True)
        )
        result_df, pending_count = scratch.store_counting(listed_df, "part IS NOT NULL")
        pending_df = (
            result_df.where("part IS NOT NULL")
            .select("part")
            .repartition(task_count(spark), "part")
        )
        result_dfs.append(result_df)
    return reduce(DataFrame.union, result_dfs).where("part IS NULL").drop("part")


def resolve_inbox_root(spark: SparkSession, inbox: str) -> str:
    root = filesystem.qualify_path(spark, str(inbox))
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(root)
    return root


def fetch_objects(
    listing: DataFrame, inbox: str, only: Column | None = None, hash_large: bool = False
) -> DataFrame:
    """Add ``content`` or ``location`` to objects matching ``only`` (default: all). Drop any missing when opened.

    With ``hash_large``, objects too large to inline are streamed once to compute their ``streamed_hash``.
    """
    spark = listing.sparkSession
    should_fetch = F.lit(True) if only is None else only
    root = filesystem.qualify_path(spark, str(inbox))
    is_large = should_fetch & (F.col("size_bytes") > max_inline_file_bytes(spark))
    with_location_df = listing.withColumn(
        "location",
        F.when(is_large, F.concat(F.lit(f"{root.rstrip('/')}/"), "file_path")),
    )
    repartitioned_df = with_location_df.withColumn("wanted", should_fetch).repartition(
        task_count(spark), "file_path"
    )
    schema = f"{with_location_df.schema.toNullable().toDDL()}, content BINARY, streamed_hash STRING"
    fetched_df = repartitioned_df.mapInArrow(partial(_fetch, root, hash_large), schema)
    return fetched_df if hash_large else fetched_df.drop("streamed_hash")


def read_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Read every object under ``inbox`` as ``file_path``, ``modified_at``, and ``content`` or ``location``."""
    return fetch_objects(list_inbox(spark, inbox), inbox).select(
        "file_path", "modified_at", "content", "location"
    )


def with_location(objects: DataFrame) -> DataFrame:
    """Add a null ``location`` column if it is missing. Objects read from a table always have inline content."""
    return (
        objects
        if "location" in objects.columns
        else objects.selectExpr("*", "string(NULL) AS location")
    )


def fetched_content_hash() -> Column:
    """Return the content hash of an object fetched with ``hash_large``."""
    return F.coalesce(files.content_hash("content"), "streamed_hash")


def with_path_metadata(listing: DataFrame) -> DataFrame:
    """Add ``file_name``, ``extension``, ``energy`` and ``route`` (the parser type)."""
    file_name = files.base_name("file_path")
    extension = files.extension(file_name)
    energy_type = files.energy_type(file_name)
    parser_type = files.get_parser_type(extension)
    return listing.withColumns(
        {
            "file_name": file_name,
            "extension": extension,
            "energy": energy_type,
            "route": parser_type,
        }
    )


def with_object_metadata(objects: DataFrame) -> DataFrame:
    """Add the ``with_path_metadata`` columns, plus the ``size_bytes`` and ``hash`` of the content."""
    size = F.expr("bigint(length(content))")
    return with_path_metadata(objects).withColumns(
        {"size_bytes": size, "hash": files.content_hash("content")}
    )


def scan_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Return one metadata row per object under ``inbox``, without its content."""
    hashed_df = fetch_objects(
        list_inbox(spark, inbox), inbox, hash_large=True
    ).withColumn("hash", fetched_content_hash())
    return with_path_metadata(hashed_df).select(
        "file_path", "file_name", "extension", "size_bytes", "hash", "energy", "route"
    )


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _ENTRIES_PER_BATCH):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def _walk_partitions(
    store: Store,
    budget: int,
    shape: EntryMapper,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partitions = (
        ListingPartition(*json.loads(partition_json))
        for batch in batches
        for partition_json in batch["part"].to_pylist()
    )
    for entries in batched(
        (entry for partition in partitions for entry in store.walk(partition, budget)),
        budget,
    ):
        file_rows = (
            (*row, None)
            for row in shape(entry for entry in entries if isinstance(entry, FileEntry))
        )
        pending_rows = (
            (*[None] * (len(schema) - 1), json.dumps(entry))
            for entry in entries
            if isinstance(entry, ListingPartition)
        )
        yield from to_record_batches(chain(file_rows, pending_rows), schema)


def _fetch(
    root: str, hash_large: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store, base = arrow_filesystem(root)

    def read_object(
        path: str, should_fetch: bool, location: str | None
    ) -> tuple[bytes | None, str | None, bool]:
        """Return the content, the streamed hash, and whether the object exists (assumed if it is not opened)."""
        if not should_fetch or (location and not hash_large):
            return None, None, True
        with suppress(FileNotFoundError), store.open_input_file(
            f"{base}/{path}"
        ) as source:
            if location:
                return None, hashlib.file_digest(source, "sha256").hexdigest(), True
            return source.read(), None, True
        return None, None, False

    # Concurrent requests hide the latency of remote stores. For local files, threads only add overhead.
    with ThreadPoolExecutor(_PARALLEL_FETCHES) as pool:
        map_fn, num_threads = (
            (map, 1)
            if isinstance(store, fs.LocalFileSystem)
            else (pool.map, _PARALLEL_FETCHES)
        )
        for batch in batches:
            is_inline = pc.and_(batch["wanted"], batch["location"].is_null())
            cumulative_bytes = np.cumsum(
                pc.if_else(is_inline, batch["size_bytes"], 0).to_numpy()
            )
            chunk_starts = np.unique(
                cumulative_bytes // (num_threads * FILE_BATCH_BYTES), return_index=True
            )[1].tolist()
            for chunk in (
                batch[start:end] for start, end in pairwise([*chunk_starts, len(batch)])
            ):
                read_args = (
                    chunk[name].to_pylist()
                    for name in ("file_path", "wanted", "location")
                )
                contents, hashes, exists_mask = zip(*map_fn(read_object, *read_args))
                fetched_batch = chunk.drop_columns("wanted").append_column(
                    "content", pa.array(contents, pa.binary())
                )
                yield fetched_batch.append_column(
                    "streamed_hash", pa.array(hashes, pa.string())
                ).filter(pa.array(exists_mask))
