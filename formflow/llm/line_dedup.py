"""Deduplicate runs of lines across a corpus, using only built-in Spark functions.

Lines are hashed and winnowed, following Schleimer, Wilkerson and Aiken, "Winnowing" (2003): the minimum hash
in each window is a fingerprint. A window is as long as the shortest removable run, so two copies of such a run
are guaranteed to share a fingerprint. Each occurrence of a shared fingerprint is extended to the left and right.
Identical extensions are grouped and compared only with their earliest occurrence, so the cost is linear rather
than quadratic in the number of occurrences. Overlapping matches are then merged into complete runs.

Headers and footers are shorter than a window. They are detected by computing the corpus-wide document frequency of
every shorter run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formflow.functions.base import let
from formflow.llm.bloom import bloom_join
from formflow.llm.documents import document_key, merge_ranges, row_struct, workspace
from formflow.operators.joins import skew_safe_join
from formflow.storage.scratch import ScratchDirectory, materialize

_WHITE_SPACE = " \t\v\f\r"
_Predicate = Callable[[Column], Column]


def find_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    min_documents: int = 5,
    min_shared_chars: int = 8,
) -> DataFrame:
    """Return ``doc`` and ``runs`` (zero-based, end-exclusive line ranges) for each document with duplicate runs.

    A run is a duplicate if it has at least ``min_lines`` lines or ``min_chars`` characters, and the same sequence of
    lines starts earlier in this document or in one with a smaller ID. A run shared by at least ``min_documents``
    documents, even a single line, needs only ``min_shared_chars`` characters. That minimum preserves lines like
    ``No.``, which recur by chance.

    The first occurrence of every line is kept. Lines are split on ``\\n``, trimmed, and compared by length and 64-bit
    hash. Blank lines neither count towards nor interrupt a run, and those between a removed line and the next
    non-blank line are also removed.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1.")

    def meets_min_length(stretch: Column) -> Column:
        return (F.size(stretch) >= min_lines) | (_count_chars(stretch) >= min_chars)

    with workspace(docs.sparkSession) as scratch:
        hashed = scratch.store(
            docs.select(document_key(), _hash_lines(F.col("text")).alias("lines"))
        )
        fingerprints = hashed.select(
            "doc", F.inline(_winnow(F.col("lines"), min_lines, meets_min_length))
        )
        shared_fingerprints = scratch.store(
            fingerprints.groupBy("fingerprint")
            .count()
            .filter("count > 1")
            .select("fingerprint")
        )
        matches = bloom_join(
            fingerprints, shared_fingerprints, "fingerprint", "left_semi"
        )

        extensions = _extend_fingerprint(
            F.col("before"), F.col("onward"), min_lines, meets_min_length
        )
        spans = scratch.store(
            matches.select("doc", "fingerprint", F.inline(extensions))
        )
        position = F.struct("doc", "start")
        first_occurrences = spans.groupBy("stretch", "fingerprint").agg(
            F.min(position).alias("earliest")
        )
        duplicates = skew_safe_join(
            spans, first_occurrences, ["stretch", "fingerprint"]
        ).filter(position > F.col("earliest"))

        short_runs = hashed.select(
            "doc",
            F.inline(_find_short_runs(F.col("lines"), min_lines, min_shared_chars)),
        )
        duplicates = duplicates.select("doc", "start", "end").unionByName(
            _find_duplicate_occurrences(scratch, short_runs, min_documents)
        )
        ranges = duplicates.groupBy("doc").agg(
            F.collect_set(F.struct("start", "end")).alias("ranges")
        )
        return materialize(
            ranges.select("doc", merge_ranges(F.col("ranges")).alias("runs"))
        )


def dedupe_lines(docs: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the removed ``runs`` and the ``n_removed`` line count per row.

    See ``find_repeated_runs`` for the matching rules. Null and blank texts are returned unchanged, and a fully
    duplicated text becomes blank. Duplicate rows are treated as a single document, so they are not deduplicated
    against each other and all get the same result.
    """
    n_removed = F.expr(
        "aggregate(runs, 0L, (total, run) -> total + run.end - run.start) AS n_removed"
    )
    return _remove_repeated_runs(docs.select("doc_id", "text"), **options).select(
        "row.doc_id", "text", "runs", n_removed
    )


def drop_repeated_lines(
    docs: DataFrame, length_column: str | None = None, min_words: int = 1, **options
) -> DataFrame:
    """Deduplicate texts as in ``dedupe_lines`` and drop modified rows left with fewer than ``min_words`` words.

    ``length_column`` names a character count column to update when a text changes.
    """
    is_modified = F.size("runs") > 0
    row = F.col("row").withField("text", F.col("text"))
    if length_column:
        length = F.length("text").cast(docs.schema[length_column].dataType)
        row = row.withField(
            length_column,
            F.when(is_modified, length).otherwise(F.col("row")[length_column]),
        )
    filtered = _remove_repeated_runs(docs, **options).filter(
        ~is_modified | F.col("text").rlike(rf"\A(?:\s*+\S++){{{min_words}}}")
    )
    return filtered.select(row.alias("row")).select("row.*")


def _hash_lines(text: Column) -> Column:
    """Return ``hash``, ``chars``, ``start`` and ``end`` per non-blank line. ``end`` extends to the next such line."""
    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    hashed = F.transform(
        trimmed,
        lambda line, idx: F.struct(
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
            idx.alias("start"),
        ),
    )

    def add_end_positions(lines: Column) -> Column:
        return F.transform(
            lines,
            lambda line, idx: line.withField(
                "end", F.coalesce(F.get(lines, idx + 1)["start"], line["start"] + 1)
            ),
        )

    return let(F.filter(hashed, lambda line: line["chars"] > 0), add_end_positions)


def _find_short_runs(lines: Column, min_lines: int, min_chars: int) -> Column:
    """Return hashed spans for runs with fewer than ``min_lines`` lines and at least ``min_chars`` characters.

    A multi-line run is included only if one of its lines is too short to qualify on its own.
    """

    def is_candidate(stretch: Column) -> Column:
        has_short_line = F.array_min(stretch["chars"]) < min_chars
        return ((F.size(stretch) == 1) | has_short_line) & (
            _count_chars(stretch) >= min_chars
        )

    def find_runs_at(start: Column) -> Column:
        counts = F.sequence(
            F.lit(1), F.least(F.size(lines) - start, F.lit(max(min_lines - 1, 1)))
        )
        return F.filter(
            F.transform(counts, lambda count: F.slice(lines, start + 1, count)),
            is_candidate,
        )

    return F.transform(
        F.flatten(F.transform(lines, lambda _, start: find_runs_at(start))),
        _to_hashed_span,
    )


def _find_duplicate_occurrences(
    scratch: ScratchDirectory, runs: DataFrame, min_documents: int
) -> DataFrame:
    """Return ``doc``, ``start`` and ``end`` for each repeat of a run found in at least ``min_documents`` documents."""
    # Counts are aggregated map-side, so only frequent runs are shuffled with their document keys.
    frequent_runs = scratch.store(
        runs.groupBy("stretch")
        .count()
        .filter(F.col("count") >= min_documents)
        .select("stretch")
    )
    occurrences = scratch.store(bloom_join(runs, frequent_runs, "stretch", "left_semi"))
    position = F.struct("doc", "start")
    doc_count = F.count_distinct("doc").alias("documents")
    run_stats = occurrences.groupBy("stretch").agg(
        doc_count, F.min(position).alias("earliest")
    )
    shared_runs = run_stats.filter(F.col("documents") >= min_documents)
    return (
        skew_safe_join(occurrences, shared_runs, "stretch")
        .filter(position > F.col("earliest"))
        .select("doc", "start", "end")
    )


def _count_chars(stretch: Column) -> Column:
    return F.aggregate(stretch["chars"], F.lit(0), lambda acc, chars: acc + chars)


def _to_hashed_span(stretch: Column) -> Column:
    return F.struct(
        F.xxhash64(stretch["hash"], stretch["chars"]).alias("stretch"),
        F.array_min(stretch["start"]).alias("start"),
        F.array_max(stretch["end"]).alias("end"),
    )


def _winnow(lines: Column, min_lines: int, meets_min_length: _Predicate) -> Column:
    """Select each window's ``fingerprint``, once per position, with its context lines in ``before`` and ``onward``."""

    def find_min_hash_index(start: Column) -> Column:
        spans = F.transform(
            F.sequence(F.lit(1), F.lit(min_lines)),
            lambda count: F.slice(lines, start + 1, count),
        )
        window = F.get(F.filter(spans, meets_min_length), 0)["hash"]
        return let(
            window,
            lambda hashes: start
            + F.array_position(hashes, F.array_min(hashes)).cast("int")
            - 1,
        )

    def to_fingerprint_struct(idx: Column) -> Column:
        lookback = F.least(idx, F.lit(min_lines - 1))
        return F.struct(
            F.get(lines, idx)["hash"].alias("fingerprint"),
            F.slice(lines, idx - lookback + 1, lookback).alias("before"),
            F.slice(lines, idx + 1, min_lines).alias("onward"),
        )

    min_indices = F.transform(lines, lambda _, start: find_min_hash_index(start))
    return F.transform(
        F.array_distinct(F.array_compact(min_indices)), to_fingerprint_struct
    )


def _extend_fingerprint(
    left_context: Column,
    right_context: Column,
    min_lines: int,
    meets_min_length: _Predicate,
) -> Column:
    """Return the hash (``stretch``), ``start`` and ``end`` of each fingerprint extension long enough to remove.

    Extensions are capped at ``min_lines`` lines, because any longer match is covered by a chain of shorter ones.
    """

    def extend_left(n_left: Column) -> Column:
        lines = F.concat(
            F.slice(left_context, F.size(left_context) - n_left + 1, n_left),
            right_context,
        )
        counts = F.sequence(n_left + 1, F.least(F.size(lines), F.lit(min_lines)))
        return F.transform(counts, lambda count: F.slice(lines, 1, count))

    spans = F.flatten(
        F.transform(F.sequence(F.lit(0), F.size(left_context)), extend_left)
    )
    return F.transform(F.filter(spans, meets_min_length), _to_hashed_span)


def _remove_repeated_runs(docs: DataFrame, **options) -> DataFrame:
    """Return the original ``row``, its duplicate ``runs``, and the ``text`` with those runs removed."""
    joined = bloom_join(
        docs.select(document_key(), row_struct()),
        find_repeated_runs(docs, **options),
        "doc",
        "left",
    )

    def drop_runs(lines: Column) -> Column:
        starts = F.array_prepend(F.col("runs.end"), 0)
        ends = F.array_append(F.col("runs.start"), F.size(lines))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    deduped_text = F.array_join(let(F.split("row.text", "\n"), drop_runs), "\n")
    text = F.when(F.isnull("runs"), F.col("row.text")).otherwise(deduped_text)
    return joined.select(
        "row", text.alias("text"), F.coalesce("runs", F.array()).alias("runs")
    )
