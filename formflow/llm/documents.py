"""Document keys and helpers for processing narrow rows and joining the results back to the texts once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.llm.bloom import bloom_join
from formflow.storage.scratch import ScratchDirectory, materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key(*extra_columns: str) -> Column:
    """Build the non-null ``doc`` struct that identifies a document and sorts by id, with null ids last."""
    content_hash = F.xxhash64("text", F.isnull("text"), *extra_columns)
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", content_hash.alias("content")
    ).alias("doc")


def row_struct() -> Column:
    """Wrap all input columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def dedupe_by_document(rows: DataFrame) -> DataFrame:
    """Keep one ``row`` per ``doc``, choosing deterministically when duplicates differ in other columns."""
    tiebreaker = F.xxhash64(F.col("row").dropFields("text").cast("string"))
    return rows.groupBy(*rows.drop("row").columns).agg(
        F.min_by("row", tiebreaker).alias("row")
    )


def replicate_documents(
    docs: DataFrame, copy_counts: DataFrame, *extra_columns: str
) -> DataFrame:
    """Repeat each document's ``row`` the requested number of times, numbered by ``copy_no``.

    ``copy_counts`` must have ``doc`` and ``copies`` for every row of ``docs``.
    """
    totals = copy_counts.groupBy("doc").agg(
        F.sum("copies").alias("copies"), (F.count("*") > 1).alias("repeated")
    )
    totals = materialize(totals.filter("copies > 0"))
    rows = docs.select(document_key(*extra_columns), row_struct())
    duplicates = totals.filter("repeated")
    unique_docs = rows.join(totals.filter("NOT repeated"), "doc")
    if not duplicates.isEmpty():
        unique_docs = unique_docs.unionByName(
            dedupe_by_document(bloom_join(rows, duplicates, "doc"))
        )
    return unique_docs.selectExpr("row", "explode(sequence(1, copies)) AS copy_no")


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )


def bounded_sample(rows: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Uniformly sample at most ``max_rows`` rows, prefiltering so that no task receives many more than that."""
    sample_key = uniform(seed, *rows.columns)
    fraction = (2 * max_rows + 100) / max(rows.count(), 1)
    return rows.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)


def merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint (``start``, ``end``) ranges.

    Runs in linear time after sorting.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever the next start exceeds the current end.
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = F.array(
        F.struct(
            F.sort_array(ranges["start"]).alias("starts"),
            F.sort_array(ranges["end"]).alias("ends"),
        )
    )
    return F.flatten(
        F.transform(
            sorted_bounds, lambda bounds: merge_sorted(bounds["starts"], bounds["ends"])
        )
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchDirectory]:
    """Provide scratch space for a multi-step job. Spark deletes each step's shuffle files once its table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with ScratchDirectory(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
