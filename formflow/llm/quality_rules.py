"""Filter out low-quality documents using two fixed rules and a decision list learned from labelled documents.

Each rejection records the rule that triggered it, such as ``symbols_per_word > 0.16``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formflow.llm.decision_lists import Rule, first_matching_rule, learn_decision_list
from formflow.llm.documents import bounded_sample, row_struct, workspace
from formflow.llm.words import (
    NON_SPACE,
    PUNCTUATION,
    TokenizedTexts,
    matching_bytes,
    hash_ngrams,
    make_text_udf,
    mix64,
    tokenize,
)

# The fixed rules reject texts that are too short or have more than half of their words in repeated trigrams.
MIN_WORDS = 50
BASE_FAILED_EXPR = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > 50 * n_words"

# Features for learned rules, as (numerator, denominator). Ratios keep the rules independent of text length.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}

# These patterns match UTF-8 bytes. Every code point has exactly one byte outside the continuation range 0x80-0xBF.
_CHARACTER_COUNTS = {
    "word_chars": r"[^\x20\x09-\x0D\x80-\xBF]",
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"[A-Z]",
    "n_digits": r"[0-9]",
    "n_punctuation": PUNCTUATION,
}
COUNT_COLUMNS = [
    "n_words",
    *_CHARACTER_COUNTS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]
_PHRASE_WORDS = 3


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000, seed: int = 0
) -> list[Rule]:
    """Learn rules that reject documents similar to those with ``quality`` 0 in ``labels``.

    At most ``max_examples`` labels are sampled uniformly, which bounds the broadcast size and training memory.
    Null labels, labels with no matching document and documents that fail the fixed rules are ignored. Duplicate
    rows count once. Returns no rules unless there are both good and bad examples.
    """
    with workspace(docs.sparkSession) as scratch:
        valid_labels = (
            labels.select("doc_id", (F.col("quality") == 0).alias("bad"))
            .dropna()
            .distinct()
        )
        sampled_labels = scratch.store(bounded_sample(valid_labels, max_examples, seed))
        labelled = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        stats = scratch.store(_with_statistics(labelled, "doc_id", "bad"))
        eligible = (
            stats.where("NOT base_failed").select("doc_id", "bad", *FEATURES).distinct()
        )
        examples = bounded_sample(eligible, max_examples, seed).toArrow().to_pandas()
    return learn_decision_list(
        examples[list(FEATURES)], examples["bad"].to_numpy(bool), seed=seed
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the fixed and learned quality rules to every row, including duplicates.

    Returns ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``rejected_by``.

    Words are whitespace-delimited and compared exactly. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs
    more than once in the text. A null or empty text has all-zero counts and fails the fixed rules.
    """
    return _with_quality_flags(docs, rules, "doc_id").select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, in a single scan with no shuffle."""
    return _with_quality_flags(docs, rules, row_struct()).where("kept").select("row.*")


def _with_quality_flags(
    docs: DataFrame, rules: Sequence[Rule], keep_col: Column | str
) -> DataFrame:
    reason = F.when(F.col("base_failed"), BASE_FAILED_EXPR).otherwise(
        first_matching_rule(rules)
    )
    return (
        _with_statistics(docs, keep_col)
        .withColumn("rejected_by", reason)
        .withColumn("kept", F.isnull("rejected_by"))
    )


def _with_statistics(docs: DataFrame, *keep_cols: Column | str) -> DataFrame:
    count_udf = make_text_udf(
        _compute_text_counts, pa.struct(dict.fromkeys(COUNT_COLUMNS, pa.int64()))
    )
    counts = (
        docs.select(*keep_cols, count_udf("text").alias("counts"))
        .select("*", "counts.*")
        .drop("counts")
    )
    ratios = [
        f"{numerator} / greatest({denom}, 1) AS {name}"
        for name, (numerator, denom) in FEATURES.items()
    ]
    return counts.selectExpr("*", *ratios, f"{BASE_FAILED_EXPR} AS base_failed")


def _compute_text_counts(texts: list[bytes]) -> pa.Array:
    words = tokenize(texts, NON_SPACE, lower=False)
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    counts = {
        "n_words": np.diff(words.bounds),
        **{
            name: histograms[:, matching_bytes(pattern)].sum(axis=1)
            for name, pattern in _CHARACTER_COUNTS.items()
        },
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": np.bincount(
            words.owners[_in_repeated_phrase(words)], minlength=len(texts)
        ),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _in_repeated_phrase(words: TokenizedTexts) -> np.ndarray:
    starts, ngram_hashes = hash_ngrams(words, _PHRASE_WORDS)
    ngram_hashes += mix64(np.arange(len(words.bounds)))[words.owners[starts]]
    order = np.argsort(ngram_hashes)
    duplicate_idx = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    mask = np.zeros(len(words.hashes), bool)
    mask[repeated_starts[:, None] + np.arange(_PHRASE_WORDS)] = True
    return mask
