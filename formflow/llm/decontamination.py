"""Find benchmark passages in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A document span that
contains enough of them must contain one of the first few, the window's prefix (Chaudhuri, Ganti and
Kaushik, 2006). Only occurrences of prefix shingles are joined. Length and position filters discard candidates
where the window cannot fit, and the rest are verified against the actual words.

Texts are scanned twice and never shuffled. The benchmark can be any size, as tasks receive only its Bloom filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formflow.functions.base import let
from formflow.llm.bloom import build_filter, bloom_join, probe_filter
from formflow.llm.documents import document_key, merge_ranges, row_struct, workspace
from formflow.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    hash_ngrams,
    make_text_udf,
    iter_text_chunks,
    tokenize,
)
from formflow.operators.joins import skew_safe_join
from formflow.storage.scratch import materialize

SHINGLE_WORDS = 3

_PROBES_PER_BATCH = 20_000
_PROBE_SCHEMA = "n_words long, shingle long, position long, lead long, context string"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    min_containment: float = 1.0,
) -> DataFrame:
    """Report benchmark overlap for every input row, including duplicates.

    The output columns are ``doc``, ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and sorted ``item_ids``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is ``window_words``
    consecutive words of an item in ``benchmark`` (``item_id``, ``text``), or the whole item if shorter. It matches an
    equally long document span that has at least ``min_containment`` of its three-word shingles at the same offsets;
    1 requires a verbatim copy. ``spans`` are the zero-based, end-exclusive word ranges covered by matches.

    Null and empty texts have no words in either input. Items that share an id are listed once.
    An item with a null id contributes to ``spans`` but is omitted from ``item_ids``.
    """
    if window_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "window_words must be at least 1, and min_containment above 0 and at most 1."
        )
    with workspace(docs.sparkSession) as scratch:
        item_windows = scratch.store(_build_item_windows(benchmark, window_words))
        shingles = scratch.store(_build_window_shingles(item_windows, min_containment))
        widths = sorted(shingles.agg(F.collect_set("width")).first()[0])
        prefixes = scratch.store(
            _select_prefix_shingles(
                shingles,
                _count_corpus_shingles(docs, build_filter(shingles, "shingle"), widths),
            )
        )

        probe = partial(
            _probe_batches, build_filter(prefixes, "shingle"), widths, window_words
        )
        texts = docs.select(document_key(), "text")
        probed = scratch.store(
            texts.mapInArrow(
                probe, f"{texts.select('doc').schema.toDDL()}, {_PROBE_SCHEMA}"
            )
        )
        matches = scratch.store(
            _verify_candidates(
                skew_safe_join(
                    probed.filter("shingle IS NOT NULL"), prefixes, "shingle"
                )
            )
        )

        doc_ranges = matches.groupBy("doc").agg(
            F.collect_set(F.struct("start", "end")).alias("ranges")
        )
        representatives = skew_safe_join(
            matches, _find_representative_windows(item_windows), "window"
        ).selectExpr("doc", "stand_in AS window")
        matched_items = skew_safe_join(
            representatives.distinct(), item_windows, "window"
        )
        doc_items = matched_items.groupBy("doc").agg(
            F.collect_set("item_id").alias("item_ids")
        )
        word_counts = probed.filter("shingle IS NULL").select("doc", "n_words")
        report = word_counts.join(
            doc_ranges.join(doc_items, "doc"), "doc", "left"
        ).withColumns(
            {
                "spans": F.coalesce(merge_ranges(F.col("ranges")), F.array()),
                "item_ids": F.sort_array(F.coalesce("item_ids", F.array())),
            }
        )
        n_hit_expr = "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_hit"
        return materialize(
            report.selectExpr(
                "doc", "doc.doc_id", "n_words", n_hit_expr, "spans", "item_ids"
            )
        )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no matches."""
    contaminated = materialize(
        find_contamination(docs, benchmark, **options).filter("n_hit > 0").select("doc")
    )
    return bloom_join(
        docs.select(document_key(), row_struct()), contaminated, "doc", "left_anti"
    ).select("row.*")


def _tokenize(lowercase_text: Column | str) -> Column:
    return F.regexp_extract_all(lowercase_text, F.lit(ALPHANUMERIC), 0)


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (``item_id``, ``window``) rows, with each window's words joined by single spaces."""

    def build_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, window_words), " ")
        )

    words = _tokenize(F.translate("text", ascii_uppercase, ascii_lowercase))
    return (
        benchmark.select(
            "item_id", F.explode(let(words, build_windows)).alias("window")
        )
        .filter("window <> ''")
        .distinct()
    )


def _build_window_shingles(
    item_windows: DataFrame, min_containment: float
) -> DataFrame:
    """Explode each distinct window into hashed shingles of ``width`` words, one row per ``offset``.

    Rows also carry the window's ``length`` and the number of shingles ``needed`` for a match.
    """

    def hash_shingles(windows: list[bytes]) -> pa.Array:
        words = tokenize(windows, ALPHANUMERIC)
        shingle_widths = np.minimum(np.diff(words.bounds), SHINGLE_WORDS)[words.owners]
        shingles = [[] for _ in windows]
        for width in range(1, SHINGLE_WORDS + 1):
            starts, hashes = hash_ngrams(words, width)
            width_mask = shingle_widths[starts] == width
            for window_index, shingle in zip(
                words.owners[starts[width_mask]], hashes[width_mask].view(np.int64)
            ):
                shingles[window_index].append(shingle)
        return pa.array(shingles, pa.list_(pa.int64()))

    hashed = (
        item_windows.select("window")
        .distinct()
        .select(
            "window",
            F.size(F.split("window", " ")).alias("length"),
            make_text_udf(hash_shingles, pa.list_(pa.int64()))("window").alias(
                "shingles"
            ),
        )
    )
    return hashed.select(
        "window",
        "length",
        F.least("length", F.lit(SHINGLE_WORDS)).alias("width"),
        F.greatest(F.ceil(F.round(F.size("shingles") * min_containment, 9)), F.lit(1))
        .cast("int")
        .alias("needed"),
        F.posexplode_outer("shingles").alias("offset", "shingle"),
    )


def _filter_shingles(
    words: TokenizedTexts, bloom: np.ndarray, widths: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with the starting word indices and hashes of the shingles that pass the Bloom filter."""
    for width in widths:
        starts, hashes = hash_ngrams(words, width)
        candidates = probe_filter(bloom, hashes)
        yield width, starts[candidates], hashes[candidates].view(np.int64)


def _count_corpus_shingles(
    docs: DataFrame, bloom: np.ndarray, widths: list[int]
) -> DataFrame:
    """Count the corpus-wide ``occurrences`` of each ``shingle`` that passes the Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_text_chunks(batch["text"]):
                for _, _, shingles in _filter_shingles(
                    tokenize(texts, ALPHANUMERIC), bloom, widths
                ):
                    yield pa.record_batch(
                        list(np.unique(shingles, return_counts=True)),
                        ["shingle", "count"],
                    )

    partial_counts = docs.select("text").mapInArrow(
        count_shingles, "shingle long, count long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("count").alias("occurrences"))


def _select_prefix_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each window's rarest shingles (allowed mismatches plus one), then drop those absent from the corpus."""
    with_counts = skew_safe_join(shingles, counts, "shingle", "left").fillna(
        0, ["occurrences"]
    )
    by_rarity = F.expr(
        "sort_array(collect_list(struct(occurrences, shingle, offset))) AS by_rarity"
    )
    windows = with_counts.groupBy("window", "length", "width", "needed").agg(by_rarity)
    prefixes = windows.selectExpr(
        "* EXCEPT (by_rarity)",
        "inline(slice(by_rarity, 1, size(by_rarity) - needed + 1))",
    )
    return prefixes.filter("occurrences > 0").drop("occurrences")


def _find_representative_windows(item_windows: DataFrame) -> DataFrame:
    """Map each ``window`` to the lexicographically first window with the same set of items.

    This way, a preamble shared by many items expands to those items only once.
    """
    digests = (
        F.bit_xor(F.xxhash64(F.lit(seed), "item_id")).alias(f"digest{seed}")
        for seed in (0, 1)
    )
    windows = item_windows.groupBy("window").agg(*digests)
    representatives = windows.groupBy("digest0", "digest1").agg(
        F.min("window").alias("stand_in")
    )
    return skew_safe_join(windows, representatives, ["digest0", "digest1"]).select(
        "window", "stand_in"
    )


def _probe_batches(
    bloom: np.ndarray,
    widths: list[int],
    window_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row with a null ``shingle`` per text, plus one with the ``position`` of each candidate prefix shingle.

    A candidate's ``context`` starts ``lead`` words before the shingle.
    """
    names = ["doc", *(field.split()[0] for field in _PROBE_SCHEMA.split(", "))]
    for batch in batches:
        for first_row, texts in iter_text_chunks(batch["text"]):
            words, docs = (
                tokenize(texts, ALPHANUMERIC),
                batch["doc"][first_row : first_row + len(texts)],
            )
            n_words = np.diff(words.bounds)
            nulls = pa.nulls(len(texts), pa.int64())
            yield pa.record_batch(
                [docs, n_words, nulls, nulls, nulls, nulls.cast(pa.string())], names
            )
            for width, all_starts, shingles in _filter_shingles(words, bloom, widths):
                for offset in range(0, len(shingles), _PROBES_PER_BATCH):
                    chunk = slice(offset, offset + _PROBES_PER_BATCH)
                    starts = all_starts[chunk]
                    doc_indices = words.owners[all_starts[chunk]]
                    positions = starts - words.bounds[doc_indices]
                    leads = np.minimum(positions, window_words - width)
                    last_indices = (
                        np.minimum(starts + window_words, words.bounds[doc_indices + 1])
                        - 1
                    )
                    spans = zip(words.starts[starts - leads], words.ends[last_indices])
                    contexts = [
                        words.data[start:end].decode(errors="replace")
                        for start, end in spans
                    ]
                    columns = (
                        docs.take(doc_indices),
                        n_words[doc_indices],
                        shingles[chunk],
                        positions,
                        leads,
                        contexts,
                    )
                    yield pa.record_batch(list(columns), names)


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return ``doc``, ``window``, ``start`` and ``end`` for the candidates that are true matches."""
    aligned = candidates.withColumn("start", F.expr("position - offset"))
    in_bounds = aligned.filter(
        "n_words >= length AND start BETWEEN 0 AND n_words - length"
    )

    def count_overlap(actual: Column, expected: Column) -> Column:
        positions = F.expr("sequence(1, length - width + 1)")
        return F.size(
            F.filter(
                positions,
                lambda i: F.slice(actual, i, "width") == F.slice(expected, i, "width"),
            )
        )

    span_words = F.slice(
        _tokenize("context"), F.expr("int(greatest(lead - offset, 0)) + 1"), "length"
    )
    overlap = let(
        span_words,
        lambda actual: let(
            F.split("window", " "), lambda expected: count_overlap(actual, expected)
        ),
    )
    return in_bounds.filter(overlap >= F.col("needed")).selectExpr(
        "doc", "window", "start", "start + length AS end"
    )
