"""Partition a corpus's bigrams into a block matrix, encoded as rows that are cheap to shuffle.

Tokens are 64-bit hashes, and the hash range is split into ``side`` bands. A bigram is assigned to the cell given by
its context's band and its word's band, so even the most frequent word is spread over a full row and column of cells.
Each block of documents emits one packet per cell. Packets hold compressed arrays, which take a fraction of the
space and time of one row per token. If the grid is so fine that packets would be nearly empty, the bigrams are first
shuffled to the cells of a coarser grid and regrouped into new blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formflow.llm.words import NON_SPACE, iter_text_chunks, tokenize

# End-of-text token. When used as a context, it marks the start of a text.
END = np.uint64(1)
PAIR_COLUMNS = "contexts binary, words binary, per_context binary, word_of binary"

_BLOCK_TOKENS = 1 << 21
# Up to this grid side length, a block averages at least 500 bigrams per cell.
_DIRECT_SIDE = 64


class Pairs(NamedTuple):
    """Distinct bigrams in sorted order: pair ``i`` is (``contexts[context_of[i]]``, ``words[word_of[i]]``)."""

    contexts: np.ndarray
    words: np.ndarray
    context_of: np.ndarray
    word_of: np.ndarray

    def keys_in(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Encode the pairs as ascending integer keys, using their indices in larger sorted vocabularies."""
        rows = np.searchsorted(contexts, self.contexts)
        columns = np.searchsorted(words, self.words)
        return rows[self.context_of] * len(words) + columns[self.word_of]


class _Occurrences(NamedTuple):
    """Bigram occurrences, each with a context, a word, and the index of its document in ``docs``."""

    docs: pa.Array
    contexts: np.ndarray
    words: np.ndarray
    owners: np.ndarray


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard, one byte plane at a time."""
    values = np.asarray(values)
    downcast = values.astype(
        np.min_scalar_type(int(values.max(initial=0))).newbyteorder("<")
    )
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    writer = zstandard.ZstdCompressor(level=1).compressobj(downcast.nbytes)
    blocks = [
        writer.compress(plane.tobytes())
        + writer.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([downcast.itemsize]), *blocks, writer.flush()])


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return (
        np.stack(list(planes), axis=1).view(f"<u{packed[0]}").ravel().astype(np.int64)
    )


def pack_tokens(sorted_tokens: np.ndarray) -> bytes:
    return pack(np.diff(sorted_tokens, prepend=np.uint64(0)))


def unpack_tokens(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed).view(np.uint64))


def pack_pairs(pairs: Pairs) -> dict[str, bytes]:
    return {
        "contexts": pack_tokens(pairs.contexts),
        "words": pack_tokens(pairs.words),
        "per_context": pack(
            np.bincount(pairs.context_of, minlength=len(pairs.contexts))
        ),
        "word_of": pack(pairs.word_of),
    }


def unpack_pairs(row: Mapping[str, bytes]) -> Pairs:
    contexts = unpack_tokens(row["contexts"])
    words = unpack_tokens(row["words"])
    return Pairs(
        contexts,
        words,
        np.arange(len(contexts)).repeat(unpack(row["per_context"])),
        unpack(row["word_of"]),
    )


def union(sorted_arrays: Sequence[np.ndarray]) -> np.ndarray:
    merged = np.sort(np.concatenate(sorted_arrays))
    return merged[_run_starts(merged)]


def build_count_packets(texts: DataFrame, side: int) -> DataFrame:
    """Build one packet of bigram counts per ``cell`` and block.

    Each holds all distinct pairs, their counts in ``learned`` texts (``customers``), and total occurrences (``uses``).
    """

    def encode_block(block: _Occurrences) -> pa.RecordBatch:
        is_training = block.docs.cast(pa.int64()).to_numpy()
        return pa.RecordBatch.from_pylist(
            [
                {
                    **packet,
                    "customers": pack(
                        np.add.reduceat(is_training[doc_indices], pair_starts)
                    ),
                    "uses": len(doc_indices),
                }
                for packet, pair_starts, doc_indices in _cells(block, side)
            ]
        )

    return _map_blocks(
        texts.selectExpr("text", "learned AS doc"),
        side,
        encode_block,
        "customers binary, uses long",
    )


def build_occurrence_packets(texts: DataFrame, side: int) -> DataFrame:
    """Build one packet of bigram occurrences per ``cell`` and block.

    Each holds the distinct pairs, their counts (``uses``), and each occurrence's index into ``docs`` (``owners``).
    """

    def encode_block(block: _Occurrences) -> pa.RecordBatch:
        rows, cell_docs = [], []
        for packet, pair_starts, doc_indices in _cells(block, side):
            cell_docs.append(union([doc_indices]))
            counts = np.diff(pair_starts, append=len(doc_indices))
            rows.append(
                {
                    **packet,
                    "uses": pack(counts),
                    "owners": pack(_dense_indices(doc_indices, cell_docs[-1])),
                }
            )
        offsets = pa.array(np.cumsum([0, *map(len, cell_docs)]), pa.int32())
        docs = pa.ListArray.from_arrays(
            offsets, block.docs.take(np.concatenate(cell_docs))
        )
        return pa.RecordBatch.from_pylist(rows).append_column("docs", docs)

    columns = f"uses binary, owners binary, docs array<{texts.schema['doc'].dataType.simpleString()}>"
    return _map_blocks(texts.select("text", "doc"), side, encode_block, columns)


def _map_blocks(
    texts: DataFrame,
    side: int,
    encode_block: Callable[[_Occurrences], pa.RecordBatch],
    columns: str,
) -> DataFrame:
    """Apply ``encode_block`` to blocks that together contain every bigram occurrence exactly once."""

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(
            encode_block,
            _merge_into_blocks(
                part for batch in batches for part in _extract_bigrams(batch)
            ),
        )

    def reencode_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packets = (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        )
        for _, cell_packets in groupby(packets, lambda packet: packet["cell"][0]):
            yield from map(
                encode_block, _merge_into_blocks(map(_read_packet, cell_packets))
            )

    schema = f"cell long, {PAIR_COLUMNS}, {columns}"
    if side <= _DIRECT_SIDE:
        return texts.mapInArrow(encode_texts, schema)
    # Salt each coarse cell across several tasks to limit skew, as one bigram may make up much of the corpus.
    coarse = build_occurrence_packets(texts, math.isqrt(side)).withColumn(
        "share", F.spark_partition_id() % side
    )
    return (
        coarse.repartition("cell", "share")
        .sortWithinPartitions("cell")
        .mapInArrow(reencode_packets, schema)
    )


def _extract_bigrams(batch: pa.RecordBatch) -> Iterator[_Occurrences]:
    for first_row, texts in iter_text_chunks(batch["text"]):
        words = tokenize(texts, NON_SPACE)
        row_indices = np.arange(len(texts), dtype=np.int32)
        tokens = np.insert(words.hashes, words.bounds[1:], END)
        doc_indices = row_indices.repeat(np.diff(words.bounds) + 1)
        yield _Occurrences(
            batch["doc"].take(first_row + row_indices),
            np.roll(tokens, 1),
            tokens,
            doc_indices,
        )


def _read_packet(packet: pa.RecordBatch) -> _Occurrences:
    [row] = packet.drop_columns("docs").to_pylist()
    pairs = unpack_pairs(row)
    counts = unpack(row["uses"])
    contexts = pairs.contexts[pairs.context_of]
    words = pairs.words[pairs.word_of]
    return _Occurrences(
        packet["docs"].flatten(),
        contexts.repeat(counts),
        words.repeat(counts),
        unpack(row["owners"]),
    )


def _merge_into_blocks(parts: Iterable[_Occurrences]) -> Iterator[_Occurrences]:
    """Concatenate parts into blocks of roughly two million bigrams."""
    buffer, n_docs, n_bigrams = [], 0, 0

    def flush() -> _Occurrences:
        doc_arrays, *arrays = zip(*buffer)
        buffer.clear()
        return _Occurrences(pa.concat_arrays(doc_arrays), *map(np.concatenate, arrays))

    for part in parts:
        buffer.append(part._replace(owners=part.owners + n_docs))
        n_docs = n_docs + len(part.docs)
        n_bigrams = n_bigrams + len(part.words)
        if n_bigrams >= _BLOCK_TOKENS:
            yield flush()
            n_docs, n_bigrams = 0, 0
    if buffer:
        yield flush()


def _cells(
    block: _Occurrences, side: int
) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """For each non-empty cell, yield its packed pairs, their start offsets, and each occurrence's document index."""
    keys, context_vocab = pd.factorize(block.contexts, sort=True)
    ids, word_vocab = pd.factorize(block.words, sort=True)
    height = len(context_vocab)
    width = len(word_vocab)
    context_bands, word_bands = (
        ((tokens >> 32) * side >> 32).view(np.int64)
        for tokens in (context_vocab, word_vocab)
    )
    # Bands increase with token value, so this sort key keeps each cell contiguous and orders the pairs within it.
    keys = (word_bands[ids] * height + keys) * width + ids
    doc_indices = block.owners[np.argsort(keys)]
    keys.sort()

    band_starts = np.searchsorted(context_bands, np.arange(side))
    used_word_bands = word_bands[_run_starts(word_bands)]
    bounds = np.append(
        np.searchsorted(
            keys, (used_word_bands[:, None] * height + band_starts) * width
        ),
        len(keys),
    )
    for cell_index in np.flatnonzero(np.diff(bounds)):
        word_band = int(used_word_bands[cell_index // side])
        context_band = int(cell_index % side)
        cell_slice = slice(bounds[cell_index], bounds[cell_index + 1])
        pair_starts = _run_starts(keys[cell_slice])
        context_ids, word_ids = np.divmod(
            keys[cell_slice][pair_starts] - word_band * height * width, width
        )
        contexts = context_ids[_run_starts(context_ids)]
        words = union([word_ids])
        local_indices = _dense_indices(context_ids, contexts), _dense_indices(
            word_ids, words
        )
        pairs = Pairs(context_vocab[contexts], word_vocab[words], *local_indices)
        yield {
            "cell": context_band * side + word_band,
            **pack_pairs(pairs),
        }, pair_starts, doc_indices[cell_slice]


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])
    )


def _dense_indices(ids: np.ndarray, unique_ids: np.ndarray) -> np.ndarray:
    """Map small integer ids to their indices in the sorted ``unique_ids``."""
    lookup = np.empty(unique_ids[-1] - unique_ids[0] + 1, np.int64)
    lookup[unique_ids - unique_ids[0]] = np.arange(len(unique_ids))
    return lookup[ids - unique_ids[0]]
