"""The words and n-grams of a few texts as flat numpy arrays, for use inside tasks.

Words and n-grams are represented by 64-bit hashes. All patterns treat every non-ASCII character alike,
so they can be applied to UTF-8 bytes without decoding them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

NON_SPACE = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = (
    r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # for text whose A-Z are already lower case
)
PUNCTUATION = r"[!-/:-@\[-`{-~]+"

# Arrays for this much text stay in the processor's cache.
SLICE_BYTES = 1 << 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``bounds[t]:bounds[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray


def tokenize(texts: list[bytes], *patterns: str, lower: bool = True) -> TokenizedTexts:
    """The longest matches of the patterns, each a repeated character class. ``lower`` first folds A-Z."""
    data = b"\n".join([b"", *texts, b"\n" * 7])
    data = data.lower() if lower else data
    kinds = np.frombuffer(data.translate(_build_byte_class_table(patterns)), np.uint8)
    edges = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    opening = np.flatnonzero(kinds[edges])
    starts, ends = edges[opening], edges[opening + 1]
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(text) + 1 for text in texts)]))
    owners = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return TokenizedTexts(
        data, starts, ends, _hash_words(data, starts, ends - starts), owners, bounds
    )


def hash_ngrams(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the hash of every run of ``width`` words that lies within one text."""
    count = max(len(words.hashes) - width + 1, 0)
    hashes = words.hashes[:count]
    for step in range(1, width):
        hashes = hashes * _HASH_MULTIPLIER + words.hashes[step : step + count]
    firsts = np.flatnonzero(
        words.owners[:count] == words.owners[width - 1 : width - 1 + count]
    )
    return firsts, mix64(hashes[firsts])


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map under which all bits depend on all others."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def matching_bytes(pattern: str) -> list[int]:
    """The byte values in a character class."""
    return list(b"".join(re.findall(pattern.encode(), bytes(range(256)))))


def iter_text_chunks(
    texts: pa.Array, size: int = SLICE_BYTES
) -> Iterator[tuple[int, list[bytes]]]:
    """The first row and the UTF-8 texts of consecutive slices of about ``size`` bytes. No text is ever cut."""
    encoded = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        encoded.buffers()[1], np.int64, len(encoded), 8 * encoded.offset
    )
    firsts = np.unique(offsets // size, return_index=True)[1].tolist()
    for first, end in zip(firsts, [*firsts[1:], len(encoded)]):
        yield first, [text or b"" for text in encoded[first:end].to_pylist()]


def make_text_udf(
    kernel: Callable[[list[bytes]], pa.Array], result: pa.DataType
) -> Callable[[Column | str], Column]:
    """A column function from a kernel that turns a slice of texts into one value of type ``result`` each."""

    def text_kernel(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [kernel(part) for _, part in iter_text_chunks(texts)], result
        ).combine_chunks()

    return F.arrow_udf(text_kernel, from_arrow_type(result))


def _build_byte_class_table(patterns: tuple[str, ...]) -> bytes:
    kinds = np.zeros(256, np.uint8)
    for kind, pattern in enumerate(patterns, 1):
        kinds[matching_bytes(pattern)] = kind
    return kinds.tobytes()


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash eight bytes at a time: first the head of every word, then all further pieces of the longer ones."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(
        eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    longer = np.flatnonzero(lengths > 8)
    pieces = (lengths[longer] - 1) // 8
    word = np.repeat(longer, pieces)
    offset = 8 * (
        np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + 1
    )
    piece = (
        eights[starts[word] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word] - offset, 8)]
    )
    np.add.at(hashes, word, mix64(mix64(piece) + offset.astype(np.uint64)))
    return mix64(hashes)
