"""Split a stored table by a set of keys without shuffling its rows, even if the key set is too large to broadcast.

A Bloom filter of bounded size is broadcast instead of the keys. One scan of the table's key columns finds the
filter's few false positives, which are then excluded to make the split exact.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formflow.operators.joins import (
    broadcast_if_small,
    is_small,
    semi_join_batch,
    anti_join_batch,
)
from formflow.storage.scratch import ScratchDirectory

# Caps the broadcast size. Above roughly 30 million keys, there are enough false positives to force a shuffle anyway.
_MAX_WORDS = 1 << 21
_KEYS_PER_WORD = 4


class KeyMatchResult(NamedTuple):
    """Rows that match a key (``touched``) and rows that do not (``untouched``)."""

    touched: DataFrame
    untouched: DataFrame


def split_by_key_match(df: DataFrame, keys_df: DataFrame) -> KeyMatchResult:
    """Split ``df`` by matching on all columns of ``keys_df``. Duplicate keys are allowed, and nulls never match."""
    join_keys = keys_df.columns
    if is_small(keys_df):
        return KeyMatchResult(
            semi_join_batch(df, keys_df, join_keys),
            anti_join_batch(df, keys_df, join_keys),
        )
    scratch = ScratchDirectory(df.sparkSession)
    # Cast the keys to the table's types, since equal values of different types hash differently.
    cast_keys_df = keys_df.select(
        *(F.col(key).try_cast(df.schema[key].dataType).alias(key) for key in join_keys)
    )
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
    valid_keys_df, key_count = scratch.store_counting(
        cast_keys_df.filter(keys_not_null), "true"
    )

    # The hash's low bits select a 64-bit word, and four groups of its high bits each select one bit in that word.
    key_hash = f"xxhash64({', '.join(join_keys)})"
    word_index = f"{key_hash} & {min(1 << (key_count // _KEYS_PER_WORD).bit_length(), _MAX_WORDS) - 1}"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in range(40, 64, 6)
    )
    bloom_df = scratch.store(
        valid_keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({mask}) AS _bits")
        )
    )
    probed_df = df.join(F.broadcast(bloom_df), F.expr(f"_word = {word_index}"), "left")
    might_match = F.expr(f"{keys_not_null} AND (~_bits & ({mask})) <=> 0")

    false_positives_df = scratch.store(
        probed_df.filter(might_match)
        .select(*join_keys)
        .distinct()
        .join(valid_keys_df, join_keys, "left_anti")
    )
    flagged_df = probed_df.join(
        broadcast_if_small(false_positives_df.withColumn("_stray", F.lit(True))),
        join_keys,
        "left",
    )
    is_match = might_match & F.isnull("_stray")
    return KeyMatchResult(
        *(
            flagged_df.filter(condition).select(*df.columns)
            for condition in (is_match, ~is_match)
        )
    )
