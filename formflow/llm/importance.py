"""Select documents similar to a target corpus, per Xie et al., "Data Selection via Importance Resampling" (2023).

A bag-of-n-grams model is fitted to each of the target and raw corpora, using hashed unigrams and bigrams of word and
punctuation tokens. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k gives a weighted sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formflow.llm.documents import document_key, replicate_documents, uniform, workspace
from formflow.llm.words import (
    ALPHANUMERIC,
    PUNCTUATION,
    hash_ngrams,
    make_text_udf,
    iter_text_chunks,
    tokenize,
)
from formflow.operators.ordering import with_row_number


def fit_log_ratios(
    raw_df: DataFrame,
    target_df: DataFrame,
    num_buckets: int = 10_000,
    smoothing: float = 10.0,
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each hash bucket.

    Both DataFrames are counted in full, including duplicate rows. The target model is smoothed toward the raw model
    with a prior of ``smoothing * num_buckets`` pseudocounts, so a small target shrinks the log ratios toward zero and
    an empty target gives all zeros.
    """
    raw_counts = _count_buckets(raw_df, num_buckets)
    target_counts = _count_buckets(target_df, num_buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    prior = smoothing * num_buckets
    return np.log((target_counts / raw_probs + prior) / (target_counts.sum() + prior))


def rank_by_importance(
    docs_df: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Return ``doc``, ``doc_id``, ``log_weight``, the sampling ``rank`` and a ``selected`` flag for each row.

    Exactly ``k`` rows are selected, or all rows if there are fewer. Ranks come from a distributed sort, so ``k`` can be
    as large as the corpus. Texts without n-grams have a log weight of 0 but rank last. Identical texts with different
    ids get independent noise. Duplicate rows get the same noise and consecutive ranks.
    """

    def compute_log_weights(texts: list[bytes]) -> pa.Array:
        text_idx, features = _hash_features(texts, len(log_ratios))
        is_empty = np.bincount(text_idx, minlength=len(texts)) == 0
        return pa.array(
            np.bincount(text_idx, log_ratios[features], len(texts)),
            pa.float64(),
            mask=is_empty,
        )

    with workspace(docs_df.sparkSession) as scratch:
        weights_df = scratch.store(
            docs_df.select(
                document_key(),
                make_text_udf(compute_log_weights, pa.float64())("text").alias(
                    "log_weight"
                ),
            )
        )
        gumbel_noise = -F.log(-F.log(uniform(seed, "doc")))
        ranked_df = with_row_number(
            weights_df.withColumn("key", -(F.col("log_weight") + gumbel_noise)),
            ["key", "doc"],
            "rank",
        )
    log_weight = F.expr("coalesce(log_weight, 0) AS log_weight")
    return ranked_df.select(
        "doc", "doc.doc_id", log_weight, "rank", (F.col("rank") <= k).alias("selected")
    )


def resample(
    docs_df: DataFrame, target_df: DataFrame, k: int, seed: int = 0
) -> DataFrame:
    """Sample ``k`` rows of ``docs_df`` that resemble the texts in ``target_df``, using ``rank_by_importance``."""
    ranked_df = rank_by_importance(docs_df, fit_log_ratios(docs_df, target_df), k, seed)
    return replicate_documents(
        docs_df, ranked_df.selectExpr("doc", "int(selected) AS copies")
    ).select("row.*")


def _hash_features(
    texts: list[bytes], num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    tokens = tokenize(texts, ALPHANUMERIC, PUNCTUATION)
    bigram_starts, bigram_hashes = hash_ngrams(tokens, 2)
    hashes = np.concatenate([tokens.hashes, bigram_hashes])
    return np.concatenate([tokens.owners, tokens.owners[bigram_starts]]), (
        (hashes >> 32) * num_buckets >> 32
    ).view(np.int64)


def _count_buckets(docs_df: DataFrame, num_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for _, texts in iter_text_chunks(batch["text"]):
                counts += np.bincount(
                    _hash_features(texts, num_buckets)[1], minlength=num_buckets
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), num_buckets
    )
