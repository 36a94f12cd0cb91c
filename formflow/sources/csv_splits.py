"""Read CSV files that are too large for one task, with support for multiline quoted fields.

Each file is split into blocks at line boundaries. Whether a block starts inside quotes cannot be determined locally,
so its final quote state is computed for both initial states. A prefix scan over those two bits resolves each block's
actual state. Text that continues an earlier block's record is then moved to that block, so that blocks can be parsed
independently.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formflow.functions.delimited import (
    decode_utf8,
    first_line,
    has_balanced_quotes,
    split_lines,
)
from formflow.operators.joins import broadcast_if_small
from formflow.sources.stores import open_object
from formflow.sources.tables import max_chunk_bytes, task_count
from formflow.storage.scratch import ScratchDirectory

_BLOCK_KEYS = ["file_path", "start"]
_FILE_WINDOW = (
    "(PARTITION BY file_path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
)
_SO_FAR, _BEFORE, _WHOLE = map(
    _FILE_WINDOW.format, ("CURRENT ROW", "1 PRECEDING", "UNBOUNDED FOLLOWING")
)


def parse_in_blocks(
    files: DataFrame, separator: str, scratch: ScratchDirectory
) -> DataFrame:
    """Return ``file_path``, ``header``, ``records`` and ``records_before`` for each block, skipping malformed files.

    ``files`` must have a unique ``file_path``, ``size_bytes``, and ``content`` or ``location``. Only a single record
    has to fit in a task. Window functions run on per-block metadata, not on the block text.
    """
    blocks = scratch.store(_read_line_blocks(files, separator), wide=True)
    with_boundaries = blocks.join(
        broadcast_if_small(scratch.store(_find_record_boundaries(blocks))), _BLOCK_KEYS
    )
    continuation_expr = F.expr(
        "array_join(sort_array(collect_list(struct(start, left(text, cut) AS head))).head, '') AS rest"
    )
    continuations = (
        with_boundaries.filter("cut > 0")
        .groupBy("file_path", "owner")
        .agg(continuation_expr)
        .withColumnRenamed("owner", "start")
    )
    record_blocks = with_boundaries.filter("cut < characters").join(
        broadcast_if_small(scratch.store(continuations, wide=True)), _BLOCK_KEYS, "left"
    )
    lines = split_lines(
        F.expr("concat(substr(text, cut + 1), coalesce(rest, ''))"), separator
    )
    with_stats = record_blocks.select(*_BLOCK_KEYS, lines.alias("lines")).selectExpr(
        "*",
        "size(lines) AS count",
        "get(lines, 0) AS top",
        "array_max(transform(lines, line -> size(line))) AS width",
    )
    parsed = scratch.store(with_stats, wide=True)

    summaries = parsed.selectExpr(
        *_BLOCK_KEYS,
        f"first(top, true) OVER {_WHOLE} AS header",
        f"max(width) OVER {_WHOLE} AS widest",
        f"coalesce(sum(count) OVER {_BEFORE}, 0) AS lines_before",
    )
    return parsed.join(
        broadcast_if_small(scratch.store(summaries.filter("widest <= size(header)"))),
        _BLOCK_KEYS,
    ).selectExpr(
        "file_path",
        "header",
        "if(lines_before = 0, slice(lines, 2, count), lines) AS records",
        "greatest(lines_before - 1, 0) AS records_before",
    )


def _read_line_blocks(files: DataFrame, separator: str) -> DataFrame:
    """Read each block's ``text`` (null if invalid UTF-8) and compute its final quote state for both initial states."""
    spark = files.sparkSession
    block_size = max_chunk_bytes(spark)
    offsets_expr = f"sequence(0L, greatest(size_bytes - 1, 0), {block_size}L)"
    ranges = files.filter("content IS NULL").selectExpr(
        "file_path", "location", f"explode({offsets_expr}) AS start"
    )
    external_splits = ranges.repartition(task_count(spark), *_BLOCK_KEYS).selectExpr(
        "file_path", "location", "array(start) AS starts"
    )
    inline_splits = files.filter("content IS NOT NULL").selectExpr(
        "file_path", "content", f"{offsets_expr} AS starts"
    )
    raw_blocks = external_splits.unionByName(
        inline_splits, allowMissingColumns=True
    ).mapInArrow(
        partial(_read_lines, block_size), "file_path STRING, start BIGINT, lines BINARY"
    )
    quote_prefixed_text = F.concat(F.lit('"'), "text")
    return raw_blocks.select(
        *_BLOCK_KEYS, decode_utf8("lines", F.col("start") == 0).alias("text")
    ).select(
        "*",
        F.length("text").alias("characters"),
        (~has_balanced_quotes(F.col("text"), separator))
        .cast("int")
        .alias("from_outside"),
        (~has_balanced_quotes(quote_prefixed_text, separator))
        .cast("int")
        .alias("from_inside"),
        (F.length(first_line(quote_prefixed_text, separator)) - 1).alias("head"),
    )


def _find_record_boundaries(blocks: DataFrame) -> DataFrame:
    """For each block of a well-formed file, find how many leading characters to ``cut`` and their ``owner`` block.

    A block either preserves the quote state, flips it, or resets it to a fixed value. The state after a block is
    therefore the state after the most recent reset, flipped once for each flipping block since.
    """
    last_reset_expr = f"last(if(from_outside = from_inside, from_inside + flips, NULL), true) OVER {_SO_FAR}"
    return (
        blocks.drop("text")
        .selectExpr(
            "*", f"count_if(from_outside > from_inside) OVER {_SO_FAR} AS flips"
        )
        .selectExpr(
            "*", f"(coalesce({last_reset_expr}, 0) + flips) % 2 = 1 AS ends_inside"
        )
        .selectExpr(
            "*",
            f"if(last(ends_inside) OVER {_BEFORE}, head, 0) AS cut",
            f"last(ends_inside) OVER {_WHOLE} OR bool_or(characters IS NULL) OVER {_WHOLE} AS malformed",
        )
        .filter("NOT malformed")
        .selectExpr(
            *_BLOCK_KEYS,
            "cut",
            f"max(if(cut < characters, start, NULL)) OVER {_BEFORE} AS owner",
        )
    )


def _read_lines(
    step: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each start offset, yield any lines that begin in the byte range ``[start, start + step)``."""
    for batch in batches:
        for row_index, offsets in enumerate(batch["starts"].to_pylist()):
            with io.BufferedReader(open_object(batch, row_index)) as source:
                for start in offsets:
                    source.seek(max(start - 1, 0))
                    remaining_bytes = (
                        step + 1 - len(source.readline(step + 1)) if start else step
                    )
                    if lines := source.read(remaining_bytes):
                        lines += b"" if lines.endswith(b"\n") else source.readline()
                        path = batch["file_path"][row_index : row_index + 1]
                        yield pa.record_batch(
                            {"file_path": path, "start": [start], "lines": [lines]}
                        )
