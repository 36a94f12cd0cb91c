import random

import pytest

from formflow.llm import near_duplicates
from formflow.llm.minhash import LSHForestConfig
from formflow.llm.near_duplicates import (
    drop_near_duplicates,
    min_prefix_length,
    similarity_join,
)
from formflow.llm.queries import near_duplicate_classes
from tests.llm.brute_force import similarity_classes
from tests.llm.corpus import make_documents_df, generate_text, read_table_rows
from tests.support.compare import assert_same_rows


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def run_similarity_join(spark, texts: dict, *args, **options):
    return similarity_join(
        make_documents_df(spark, texts.items()), *args, **options
    ).select("doc_id", "class_id", "n_links")


@pytest.fixture
def searched_depths(monkeypatch) -> list[int]:
    depths = []
    original_canopies = near_duplicates._canopies

    def record_depth(leaves, depth):
        depths.append(depth)
        return original_canopies(leaves, depth)

    monkeypatch.setattr(near_duplicates, "_canopies", record_depth)
    return depths


@pytest.fixture
def texts_sent(monkeypatch) -> list[int]:
    """Record the number of texts sent to comparison tiles in each verification pass."""
    text_counts = []
    original_verify = near_duplicates._ForestSearch._verify

    def record_text_count(search, members, *depths):
        text_counts.append(members.selectExpr("coalesce(sum(blocks), 0)").first()[0])
        return original_verify(search, members, *depths)

    monkeypatch.setattr(near_duplicates._ForestSearch, "_verify", record_text_count)
    return text_counts


def test_classes_and_links_match_brute_force(result_of, corpus_dir):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(corpus_dir)}
    assert_same_rows(
        result_of(near_duplicate_classes, corpus_dir), similarity_classes(texts)
    )


def test_tiling_large_group_counts_each_link_exactly_once(spark, searched_depths):
    texts = {
        doc_id: apply_random_edits(generate_text(0, 150), doc_id % 4, doc_id)
        for doc_id in range(240)
    }
    assert_same_rows(
        run_similarity_join(spark, texts, block_shingles=12_000),
        similarity_classes(texts),
    )
    assert searched_depths[0] == LSHForestConfig().depth > searched_depths[-1]


def test_disabling_link_counts_reduces_comparisons_and_preserves_classes(
    spark, texts_sent
):
    texts = {
        doc_id: apply_random_edits(generate_text(0, 150), 1, doc_id)
        for doc_id in range(400)
    }
    texts |= {
        400 + doc_id: apply_random_edits(texts[doc_id], 3 + doc_id % 2, 400 + doc_id)
        for doc_id in range(12)
    }
    expected = [row[:2] for row in similarity_classes(texts)]
    totals = {}
    for count_links in (True, False):
        texts_sent.clear()
        options = {"count_links": count_links, "block_shingles": 6000}
        classes_df = similarity_join(
            make_documents_df(spark, texts.items()), LSHForestConfig(depth=5), **options
        )
        assert_same_rows(classes_df.select("doc_id", "class_id"), expected)
        totals[count_links] = sum(texts_sent)
    assert totals[False] < totals[True] / 4


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, texts_sent):
    texts = {
        doc_id: f"{generate_text(0, 100)} {generate_text(1 + doc_id % 390, 30)} {doc_id}"
        for doc_id in range(400)
    }
    expected = similarity_classes(texts)
    assert sum(n_links for _, _, n_links in expected) == 20
    assert_same_rows(
        run_similarity_join(
            spark, texts, LSHForestConfig(depth=5), block_shingles=1500
        ),
        expected,
    )
    assert sum(texts_sent) < 10 * len(texts)


def test_searches_only_max_depth_when_all_duplicates_are_highly_similar(
    spark, searched_depths
):
    texts = {
        doc_id: generate_text(doc_id // 2, 300) + " end" * (doc_id % 2)
        for doc_id in range(100)
    }
    assert_same_rows(
        run_similarity_join(spark, texts, target_recall=0.9999),
        similarity_classes(texts),
    )
    assert searched_depths == [LSHForestConfig().depth]


def test_threshold_is_inclusive_and_classes_are_transitive(spark):
    words = generate_text(0, 400).split()
    texts = {
        doc_id: " ".join(words[10 * doc_id : 10 * doc_id + 94]) for doc_id in range(12)
    }
    texts |= {
        20: " ".join(words[121:215]),
        21: "Two  WORDS",
        22: "two\nwords",
        23: "words two",
        24: "",
        25: "",
    }
    expected = similarity_classes(texts)
    assert {(11, 0, 1), (20, 20, 0), (22, 21, 1), (23, 23, 0), (25, 25, 0)} <= set(
        expected
    )
    assert_same_rows(run_similarity_join(spark, texts), expected)
    assert_same_rows(
        run_similarity_join(spark, texts, LSHForestConfig(threshold=0.5)),
        similarity_classes(texts, 0.5),
    )


def test_keeps_one_row_per_class(spark):
    text = generate_text(0, 200)
    rows = [
        (None, text),
        (7, apply_random_edits(text, 1, 1)),
        (5, text),
        (5, text),
        (8, None),
        (9, None),
        (None, generate_text(1, 20)),
    ]
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert_same_rows(deduped_df, make_documents_df(spark, [rows[2], *rows[4:]]))


def test_rejects_unreachable_target_recall():
    assert (
        min_prefix_length(LSHForestConfig(), 0.99) == 8
        and min_prefix_length(LSHForestConfig(), 0.9999) == 6
    )
    with pytest.raises(ValueError, match="too few trees"):
        min_prefix_length(LSHForestConfig(trees=2), 0.99)
