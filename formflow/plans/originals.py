"""Store originals that are too large to inline in the archive table as separate files alongside it."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from formflow.sources.stores import arrow_filesystem
from formflow.sources.tables import task_count

_CHUNK_BYTES = 4 << 20
_HASH_RESULT_SCHEMA = pa.schema(
    {
        "location": pa.string(),
        "found_hash": pa.string(),
        "found_bytes": pa.int64(),
        "copy": pa.string(),
    }
)


def hash_and_copy_objects(objects: DataFrame, copy_to: str | None = None) -> DataFrame:
    """Hash and optionally copy the file at each ``location``, skipping files that no longer exist.

    Returns ``found_hash``, ``found_bytes`` and the ``copy`` path (null without ``copy_to``) for each location.
    """
    locations = (
        objects.select("location")
        .dropna()
        .repartition(task_count(objects.sparkSession), "location")
        .distinct()
    )
    schema = "location STRING, found_hash STRING, found_bytes BIGINT, copy STRING"
    return locations.mapInArrow(partial(_hash_and_copy_batches, copy_to), schema)


def _hash_and_copy_batches(
    copy_to: str | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for location in (
        location for batch in batches for location in batch["location"].to_pylist()
    ):
        (filesystem, path), digest = arrow_filesystem(location), hashlib.sha256()
        # Each task attempt writes to a unique path, so a failed attempt never leaves a partial file at a referenced path.
        copy_location = copy_to and f"{copy_to}/{uuid.uuid4().hex}"
        with suppress(FileNotFoundError), filesystem.open_input_file(
            path
        ) as source, _open_output_stream(copy_location) as sink:
            while chunk := source.read(_CHUNK_BYTES):
                digest.update(chunk)
                sink.write(chunk)
            yield pa.record_batch(
                [[location], [digest.hexdigest()], [source.tell()], [copy_location]],
                schema=_HASH_RESULT_SCHEMA,
            )


def _open_output_stream(location: str | None) -> pa.NativeFile:
    if not location:
        return pa.MockOutputStream()
    filesystem, path = arrow_filesystem(location)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path)
