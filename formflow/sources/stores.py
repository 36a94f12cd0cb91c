"""List and open inbox files on executors, a bounded number at a time.

A store is listed in partitions. When a walk exhausts its entry budget, it yields the unvisited partitions for other
tasks to list. This prevents a flat bucket or one large subtree from skewing the work onto a single task.
"""

from __future__ import annotations

import math
import os
import re
import string
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, pairwise
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

PAGE = 1000

_CROWDED_FOLDER = 10_000
_FOLDER_SHARDS = 16
_KEY_ALPHABETS = (string.digits, string.ascii_uppercase, string.ascii_lowercase)


class FileEntry(NamedTuple):
    """File metadata, with timestamps in microseconds. ``changed_at`` also tracks renames if the store supports it."""

    file_path: str
    size_bytes: int
    modified_at: int
    changed_at: int


class ListingPartition(NamedTuple):
    """The key range ``(start, end]``, or the directory ``start``, optionally limited to one hash shard (``share``)."""

    start: str = ""
    end: str | None = None
    share: int | None = None


@dataclass(frozen=True)
class FileSystemStore:
    """A directory on a mounted or Arrow-supported file system. Arrow lists each remote directory in a single call."""

    root: str

    def walk(
        self, part: ListingPartition, budget: float
    ) -> Iterator[FileEntry | ListingPartition]:
        store, base = arrow_filesystem(self.root)
        list_children = (
            partial(_list_mounted_folder, base)
            if isinstance(store, fs.LocalFileSystem)
            else partial(_list_remote_folder, store, base)
        )
        stack = [list_children(part)]
        while stack:
            child, budget = next(stack[-1], None), budget - 1
            if child is None:
                stack.pop()
            elif (
                isinstance(child, ListingPartition)
                and budget > 0
                and (child.share is None or math.isinf(budget))
            ):
                stack.append(list_children(child))
            else:
                yield child


@dataclass(frozen=True)
class S3Store:
    """The objects under a prefix in an S3-compatible bucket. ``connect`` returns a boto3-compatible client."""

    connect: Callable[[], object]
    name: str
    prefix: str = ""

    def walk(
        self, part: ListingPartition, budget: float
    ) -> Iterator[FileEntry | ListingPartition]:
        list_page = partial(
            self.connect().list_objects_v2,
            Bucket=self.name,
            Prefix=self.prefix,
            MaxKeys=PAGE,
        )
        first_key = None
        pagination_args = {"StartAfter": self.prefix + part.start}
        while True:
            page = list_page(**pagination_args)
            for obj in page.get("Contents", []):
                key = obj["Key"].removeprefix(self.prefix)
                if part.end is not None and key > part.end:
                    return
                first_key = first_key or key
                budget = budget - 1
                modified_at = round(obj["LastModified"].timestamp() * 1e6)
                if not key.endswith("/"):
                    yield FileEntry(key, obj["Size"], modified_at, modified_at)
            if not page["IsTruncated"]:
                return
            if first_key and budget <= 0:
                yield from _split_key_range(first_key, key, part.end)
                return
            pagination_args = {"ContinuationToken": page["NextContinuationToken"]}


Store = FileSystemStore | S3Store


def get_store(root: str) -> Store:
    """Return the store for a fully qualified path. S3 buckets use paginated listing if boto3 is installed."""
    if s3_match := re.fullmatch("s3[an]?://([^/]+)/?(.*?)/*", root):
        with suppress(ImportError):
            import boto3

            return S3Store(
                partial(boto3.client, "s3"),
                s3_match[1],
                s3_match[2] and f"{s3_match[2]}/",
            )
    return FileSystemStore(root)


def arrow_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified location to an Arrow file system and path."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    store, path = fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe=":/@")
    )
    return store, path.rstrip("/")


def open_object(batch: pa.RecordBatch, row_index: int) -> BinaryIO:
    """Open a row's inline ``content`` as a binary stream, or its ``location`` if it was too large to inline."""
    if batch["content"][row_index].is_valid:
        return pa.BufferReader(batch["content"][row_index].as_buffer())
    store, path = arrow_filesystem(batch["location"][row_index].as_py())
    return store.open_input_file(path)


def _list_mounted_folder(
    base: str, part: ListingPartition
) -> Iterator[FileEntry | ListingPartition]:
    with suppress(FileNotFoundError), os.scandir(
        os.path.join(base, part.start)
    ) as entries:
        first_entries = list(islice(entries, _CROWDED_FOLDER))
        if len(first_entries) == _CROWDED_FOLDER and part.share is None:
            # Listing names is cheap compared with stat calls, so every shard scans the whole directory.
            yield from (
                ListingPartition(part.start, share=shard)
                for shard in range(_FOLDER_SHARDS)
            )
            return
        for entry in chain(first_entries, entries):
            if (
                part.share is not None
                and zlib.crc32(os.fsencode(entry.name)) % _FOLDER_SHARDS != part.share
            ):
                continue
            path = os.path.join(part.start, entry.name)
            with suppress(FileNotFoundError):
                if entry.is_dir():
                    yield ListingPartition(path)
                elif entry.is_file():
                    stat = entry.stat()
                    yield FileEntry(
                        path,
                        stat.st_size,
                        stat.st_mtime_ns // 1000,
                        stat.st_ctime_ns // 1000,
                    )


def _list_remote_folder(
    store: fs.FileSystem, base: str, part: ListingPartition
) -> Iterator[FileEntry | ListingPartition]:
    for info in store.get_file_info(
        fs.FileSelector(f"{base}/{part.start}".rstrip("/"), allow_not_found=True)
    ):
        path = info.path[len(base) + 1 :]
        if info.type == fs.FileType.File:
            yield FileEntry(
                path, info.size, info.mtime_ns // 1000, info.mtime_ns // 1000
            )
        elif info.type == fs.FileType.Directory:
            yield ListingPartition(path)


def _split_key_range(
    first_key: str, last: str, end: str | None
) -> list[ListingPartition]:
    """Split ``(last, end]`` on sibling prefixes of ``last``, at each depth up to where it differs from ``first_key``."""
    split_points = set()
    for depth, key_char in enumerate(
        last[: len(os.path.commonprefix([first_key, last])) + 1]
    ):
        alphabet = next((chars for chars in _KEY_ALPHABETS if key_char in chars), "0Aa")
        split_points.update(last[:depth] + char for char in alphabet if char > key_char)
    boundaries = [
        last,
        *sorted(point for point in split_points if end is None or point < end),
        end,
    ]
    return [ListingPartition(*bounds) for bounds in pairwise(boundaries)]
