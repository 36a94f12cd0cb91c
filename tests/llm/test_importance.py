import math
import re
from collections import Counter

import numpy as np
import pytest

from formflow.llm.importance import (
    _hash_features,
    fit_log_ratios,
    rank_by_importance,
    resample,
)
from formflow.llm.queries import quality_sample, read_documents
from tests.llm.corpus import (
    index_by_doc_id,
    make_documents_df,
    generate_text,
    read_table_rows,
)


def test_selection_predicts_held_out_quality_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    docs = read_documents(spark, sample_dir)
    target = docs.filter(
        docs.doc_id.isin([doc_id for doc_id in labels if labels[doc_id] and doc_id % 3])
    )
    ranked = index_by_doc_id(
        rank_by_importance(docs, fit_log_ratios(docs, target), k=850)
    )
    is_correct = [
        ranked[doc_id]["selected"] == bool(quality)
        for doc_id, quality in labels.items()
        if doc_id % 3 == 0
    ]
    assert np.mean(is_correct) >= 0.93


def test_query_sample_fraction_matches_positive_label_rate(result_of, sample_dir):
    ranked = index_by_doc_id(result_of(quality_sample, sample_dir))
    positive_rate = np.mean(
        [row["quality"] for row in read_table_rows(sample_dir, "labels")]
    )
    assert sum(row["selected"] for row in ranked.values()) == round(
        positive_rate * len(ranked)
    )
    assert sorted(row["rank"] for row in ranked.values()) == list(
        range(1, len(ranked) + 1)
    )


def test_query_ranks_by_full_corpus_likelihood_ratios(result_of, sample_dir):
    positive_ids = {
        row["doc_id"] for row in read_table_rows(sample_dir, "labels") if row["quality"]
    }
    texts = {row["doc_id"]: row["text"].encode() for row in read_table_rows(sample_dir)}
    buckets = {
        doc_id: _hash_features([text], 10_000)[1].tolist()
        for doc_id, text in texts.items()
    }
    raw_counts, target_counts = (
        Counter(bucket for doc_id in ids for bucket in buckets[doc_id])
        for ids in (texts, positive_ids)
    )
    raw_total = raw_counts.total() + 10_000
    target_total = target_counts.total() + 100_000
    ratios = {
        bucket: (target_counts[bucket] * raw_total / (count + 1) + 100_000)
        / target_total
        for bucket, count in raw_counts.items()
    }
    ranked = result_of(quality_sample, sample_dir).sort_by("rank")
    log_weights = np.array(
        [
            sum(math.log(ratios[bucket]) for bucket in buckets[doc_id])
            for doc_id in ranked["doc_id"].to_pylist()
        ]
    )
    assert ranked["log_weight"].to_numpy() == pytest.approx(log_weights)
    # Gumbel noise can only reorder documents with similar weights.
    assert (log_weights - np.minimum.accumulate(log_weights)).max() < 15


def test_weights_are_likelihood_ratios(spark):
    texts = ["The cat, the hat!!", "buy now!! buy now!!", "the cat sat"]
    n_buckets = 1 << 20
    prior = 8

    def extract_features(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text.lower())
        return [*tokens, *zip(tokens, tokens[1:])]

    raw_counts = Counter(
        feature for text in texts for feature in extract_features(text)
    )
    target_counts = Counter(extract_features(texts[0]))
    docs = make_documents_df(spark, enumerate(texts))
    log_ratios = fit_log_ratios(
        docs, docs.filter("doc_id = 0"), n_buckets, prior / n_buckets
    )
    for doc_id, row in index_by_doc_id(
        rank_by_importance(docs, log_ratios, k=1)
    ).items():
        raw_probs = {
            feature: (raw_counts[feature] + 1) / (raw_counts.total() + n_buckets)
            for feature in raw_counts
        }
        target_probs = {
            feature: (target_counts[feature] + prior * raw_probs[feature])
            / (target_counts.total() + prior)
            for feature in raw_counts
        }
        expected = sum(
            math.log(target_probs[feature] / raw_probs[feature])
            for feature in extract_features(texts[doc_id])
        )
        assert row["log_weight"] == pytest.approx(expected)


def test_documents_are_sampled_in_proportion_to_weight(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'two words', 'word') AS text"
    )
    sampled = rank_by_importance(docs, np.array([math.log(3) / 2]), k=1000).filter(
        "selected"
    )
    assert sampled.filter("doc_id % 2 = 0").count() == pytest.approx(750, abs=45)


def test_blank_texts_rank_last(spark):
    docs = make_documents_df(spark, enumerate([None, "", " \n", "bad " * 99]))
    assert [
        row.doc_id
        for row in rank_by_importance(docs, np.array([-5.0]), k=1)
        .filter("selected")
        .collect()
    ] == [3]


def test_resample_returns_selected_documents(spark):
    docs = make_documents_df(
        spark,
        [
            *((doc_id, generate_text(1, 200)) for doc_id in range(3)),
            (3, "$$$ buy " * 300),
        ],
    )
    assert (
        sorted(resample(docs, docs.filter("doc_id = 0"), k=3).collect())
        == sorted(docs.collect())[:3]
    )
    assert not fit_log_ratios(docs, docs.limit(0)).any()
