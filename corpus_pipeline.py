"""Build a training mix from raw documents: filter, deduplicate, decontaminate and resample by source weight.

Each stage is a function of ``(spark, docs, sf_dir)``. It processes the full output of the previous stage and reads
reference tables (``labels``, ``benchmark``) from ``sf_dir``. See ``formflow.llm`` and each stage's operator for the
handling of null ids, null and empty texts, duplicate rows, extra columns and empty tables.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from formflow.llm.decontamination import drop_contaminated
from formflow.llm.documents import workspace
from formflow.llm.line_dedup import drop_repeated_lines
from formflow.llm.mixing import cycling_weights, mix_sources
from formflow.llm.near_duplicates import drop_near_duplicates
from formflow.llm.quality_rules import MIN_WORDS, drop_low_quality, learn_quality_rules
from formflow.llm.queries import SOURCE_WEIGHTS, read_documents, read_table
from formflow.session import build_session
from formflow.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or those learned from ``labels``, including null and empty texts."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen line sequences, update ``n_chars``, and drop documents that become too short."""
    return drop_repeated_lines(
        docs, "n_chars" if "n_chars" in docs.columns else None, MIN_WORDS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, exact duplicates and repeated rows, keeping one row with the smallest id per group.

    Both the current texts and the originals in ``documents`` (before line deduplication) are compared.
    """
    return drop_near_duplicates(docs, originals=read_documents(spark, sf_dir))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; ``copy_no`` numbers the copies of a document."""
    return mix_sources(docs, cycling_weights(SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
