import random

import pytest

from formflow.llm import bloom, decontamination
from formflow.llm.decontamination import drop_contaminated, find_contamination
from formflow.llm.queries import benchmark_overlap
from tests.llm.corpus import index_by_doc_id, make_documents_df, generate_text


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


@pytest.mark.parametrize("min_containment", [1.0, 0.5])
def test_prefix_filter_has_no_false_negatives(spark, monkeypatch, min_containment):
    # Saturate the Bloom filter so that every key passes, as it would with a very large benchmark.
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    rng = random.Random(0)
    doc_words = [
        rng.choices("abcd", k=rng.randint(0, 40)) + rng.choices("axy", k=2)
        for _ in range(150)
    ]
    item_words = [
        *(rng.choices("abcd", k=length) for length in (4, 5, 6, 7, 12, 12)),
        ["x"],
        ["y", "a"],
    ]

    def is_match(window, candidate):
        n = min(len(window), 3)
        positions = range(len(window) - n + 1)
        n_matches = sum(window[i : i + n] == candidate[i : i + n] for i in positions)
        return n_matches >= min_containment * len(positions)

    docs = make_documents_df(spark, enumerate(map(" ".join, doc_words)))
    benchmark = items(spark, map(", ".join, item_words))
    actual = index_by_doc_id(
        find_contamination(
            docs, benchmark, window_words=6, min_containment=min_containment
        )
    )
    for doc_id, words in enumerate(doc_words):
        hits = [
            (item_id, range(start, start + len(window)))
            for item_id, item in enumerate(item_words)
            for window in (item[i : i + 6] for i in range(max(len(item) - 5, 1)))
            for start in range(len(words) - len(window) + 1)
            if is_match(window, words[start:])
        ]
        hit_positions = sorted(
            {position for _, positions in hits for position in positions}
        )
        assert [
            i
            for span in actual[doc_id]["spans"]
            for i in range(span["start"], span["end"])
        ] == hit_positions
        assert actual[doc_id]["n_hit"] == len(hit_positions)
        assert actual[doc_id]["item_ids"] == sorted({item_id for item_id, _ in hits})


def test_matches_do_not_cross_document_boundaries(spark):
    words = generate_text(0, 10).split()
    texts = [
        " ".join(words[:9]),
        " ".join(words[9:]),
        "—".join(words),
        "-".join(words).upper(),
    ]
    docs = make_documents_df(
        spark,
        [
            *enumerate(texts),
            (4, f"{generate_text(1, 50_000)}\n{generate_text(0, 10)}"),
            (None, texts[3]),
        ],
    )
    assert sorted(
        row.doc_id
        for row in drop_contaminated(
            docs, items(spark, [generate_text(0, 10)])
        ).collect()
    ) == [0, 1, 2]
    assert drop_contaminated(docs, items(spark, [])).count() == 6


def test_shared_preamble_lists_each_item_once(spark):
    preamble = generate_text(0, 60)
    benchmark = items(
        spark, [*(f"{preamble} q{number}" for number in range(200)), "again"]
    )
    representatives = decontamination._find_representative_windows(
        decontamination._build_item_windows(benchmark, 10)
    )
    assert representatives.select("stand_in").distinct().count() == 1 + 200 + 1
    actual = index_by_doc_id(
        find_contamination(
            make_documents_df(spark, [(1, preamble), (2, "again " * 50_000)]), benchmark
        )
    )
    assert (actual[1]["item_ids"], actual[2]["item_ids"], actual[2]["n_hit"]) == (
        list(range(200)),
        [200],
        50_000,
    )
