"""Queries that run each operator with its production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) for a
subset of them, ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label). Unless noted otherwise,
each query returns one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.llm.decontamination import find_contamination
from formflow.llm.documents import bounded_sample
from formflow.llm.hard_negatives import mine_hard_negatives
from formflow.llm.importance import fit_log_ratios, rank_by_importance
from formflow.llm.language_id import identify_languages, learn_profiles
from formflow.llm.language_model import score_texts
from formflow.llm.licence_scan import scan_licences
from formflow.llm.line_dedup import dedupe_lines
from formflow.llm.mixing import cycling_weights, plan_mix
from formflow.llm.near_duplicates import similarity_join
from formflow.llm.quality_rules import evaluate_quality, learn_quality_rules
from formflow.llm.secret_scan import SECRET_PATTERNS, find_secrets
from formflow.llm.spelling import group_variants, word_occurrences
from formflow.llm.toxicity import learn_toxicity, score_toxicity
from formflow.sources.tables import repartition_small_scan
from formflow.storage.scratch import materialize

SOURCE_WEIGHTS = (1, 2, 3)
# Maximum number of labelled documents used to fit the target model for importance resampling.
MAX_TARGET_DOCUMENTS = 200_000
# Rows whose id is divisible by this are the anchors for hard negative mining.
ANCHOR_STEP = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def held_out(n_folds: int, fold: int = 2) -> Column:
    """Flag documents whose id hashes to the holdout ``fold`` out of ``n_folds``. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, cycling source weights 1, 2, 3."""
    plan = plan_mix(read_documents(spark, data_dir), cycling_weights(SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three quarters of the corpus."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, learn_profiles(docs.filter(~held_out(4))))
    return predictions.select("doc_id", held_out(4), "lang_pred", "score")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance-sample documents similar to those labelled good, at a rate equal to the fraction of good labels."""
    docs = read_documents(spark, data_dir)
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .dropna()
        .distinct()
    )
    target_ids = materialize(
        bounded_sample(
            labels.filter("quality = 1").select("doc_id"), MAX_TARGET_DOCUMENTS, seed=0
        )
    )
    positive_rate = labels.agg(F.expr("coalesce(avg(int(quality = 1)), 1)")).first()[0]
    log_ratios = fit_log_ratios(
        docs, docs.join(F.broadcast(target_ids), "doc_id", "left_semi")
    )
    return rank_by_importance(
        docs, log_ratios, k=round(positive_rate * docs.count())
    ).drop("doc")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (Jaccard >= 0.8 on five-word shingles)."""
    return similarity_join(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licence texts and notices in each document, reporting matches as ``licence:start:end``."""
    return scan_licences(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(licences)) AS n_licences",
        "array_join(licences, ',') AS licences",
        "array_join(transform(matches, at -> concat_ws(':', at.licence, at.start, at.end)), ',') AS matches",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of at least three lines or 200 characters, and shorter ones in five or more documents."""
    return dedupe_lines(read_documents(spark, data_dir)).select(
        "doc_id", "text", "n_removed"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned quality rules."""
    docs = read_documents(spark, data_dir)
    results = evaluate_quality(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity under a model trained on six sevenths of the corpus."""
    scores = score_texts(read_documents(spark, data_dir), ~held_out(7))
    return scores.select("doc_id", held_out(7), *scores.columns[1:])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return find_secrets(read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matching items."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per (anchor, positive, hard negative), matching every hundredth embedding against the full set."""
    return mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % ANCHOR_STEP == 0
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and most toxic span, using a network trained on 80% of the labels."""
    docs = read_documents(spark, data_dir)
    is_held_out = held_out(5, fold=0)
    model = learn_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = F.expr("int(score >= 0.5) AS predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out, "score", predicted, "worst_start", "worst_end"
    )


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word of the corpus, with the more frequent spelling that it is a variant of."""
    return group_variants(word_occurrences(read_documents(spark, data_dir)))
