"""Size-bounded Bloom filters for pruning non-matching rows before a join.

A filter has no false negatives. With too many keys, false positives increase until the join degrades to a regular one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formflow.operators.joins import skew_safe_join

# Caps the broadcast size. Enough for roughly ten million keys.
MAX_WORDS = 1 << 21

# A hash's low bits select a 64-bit word, and four groups of its high bits each select one bit in that word.
_SHIFTS = (40, 46, 52, 58)


def bloom_join(
    rows: DataFrame, build_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join wide rows to a materialized table that matches few of them, shuffling only the candidate matches.

    For a left or anti join, the remaining rows are scanned a second time and bypass the shuffle.
    """
    size = _filter_size_in_words(build_df, bits_per_key=16)
    hash_expr = f"xxhash64({key})"
    filter_words = F.broadcast(_aggregate_filter_words(build_df, hash_expr, size))
    probed = rows.join(
        filter_words, F.expr(f"_word = {hash_expr} & {size - 1}"), "left"
    )
    might_match = F.expr(
        f"(_bits & {_bit_mask_expr(hash_expr)}) <=> {_bit_mask_expr(hash_expr)}"
    )
    joined = skew_safe_join(
        probed.filter(might_match).select(*rows.columns), build_df, key, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        probed.filter(~might_match).select(*rows.columns), allowMissingColumns=True
    )


def build_filter(rows: DataFrame, key: str) -> np.ndarray:
    """Build a Bloom filter from a column of well-mixed 64-bit hashes, sized for far more probes than keys."""
    bloom = np.zeros(_filter_size_in_words(rows, bits_per_key=128), np.int64)
    filter_words = _aggregate_filter_words(rows, key, len(bloom)).toArrow()
    bloom[filter_words["_word"].to_numpy()] = filter_words["_bits"].to_numpy()
    return bloom.view(np.uint64)


def probe_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned hashes that the filter might contain."""
    words = bloom[(hashes & (len(bloom) - 1)).view(np.int64)]
    candidates = np.flatnonzero(words)
    for shift in _SHIFTS:
        candidates = candidates[
            (words[candidates] >> (hashes[candidates] >> shift & 63) & 1).astype(bool)
        ]
    return candidates


def _filter_size_in_words(rows: DataFrame, bits_per_key: int) -> int:
    return min(1 << (rows.count() * bits_per_key // 64).bit_length(), MAX_WORDS)


def _bit_mask_expr(hash_expr: str) -> str:
    return f"({' | '.join(f'shiftleft(1L, int(shiftrightunsigned({hash_expr}, {shift}) & 63))' for shift in _SHIFTS)})"


def _aggregate_filter_words(rows: DataFrame, hash_expr: str, size: int) -> DataFrame:
    return rows.groupBy(F.expr(f"{hash_expr} & {size - 1} AS _word")).agg(
        F.expr(f"bit_or({_bit_mask_expr(hash_expr)}) AS _bits")
    )
