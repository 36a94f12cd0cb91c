import random
from os.path import commonprefix

import pyarrow as pa
import pytest

from formflow.llm import queries
from formflow.llm.spelling import group_variants, find_one_edit_pairs, word_occurrences
from formflow.storage.scratch import ScratchDirectory
from tests.llm.corpus import make_documents_df
from tests.support.compare import assert_same_rows


def is_one_edit_apart(left, right):
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def make_words_df(spark, words):
    return spark.createDataFrame(pa.table({"word": pa.array(words, pa.string())}))


def test_one_edit_pairs_match_brute_force(spark):
    rng, half = random.Random(0), "xy" * 50_000
    words = {
        "".join(rng.choices("abÿ\U0001f600", [4, 4, 1, 1], k=rng.randint(0, 7)))
        for _ in range(900)
    }
    words |= {"any", "an", "amy"}
    words |= {
        half + half,
        half + half[1:],
        half + "z" + half[1:],
        half[1:] + half,
        half + half + "x",
    }
    with ScratchDirectory(spark) as scratch:
        pairs_df = find_one_edit_pairs(make_words_df(spark, words), scratch)
        assert_same_rows(
            pairs_df,
            [
                (left, right)
                for left in words
                for right in words
                if is_one_edit_apart(left, right)
            ],
        )


def test_group_variants_resolves_canonical_forms_with_ties_and_chains(spark):
    chain_counts = {
        "aaaaa": 3,
        "aaaab": 6,
        "aaabb": 12,
        "aabbb": 24,
        "abbbb": 48,
        "bbbbb": 96,
        "bbbbc": 49,
    }
    counts = chain_counts | {
        "house": 3,
        "mouse": 6,
        "Éouse": 6,
        "alone": 3,
        "rarer": 2,
        "aaaa": 99,
        None: 5,
    }
    grouped_df = group_variants(
        make_words_df(spark, [word for word, n in counts.items() for _ in range(n)])
    )
    assert_same_rows(
        grouped_df,
        [
            ("aaaaa", "aaaab", "bbbbb", 3, 1, 6),
            ("aaaab", "aaabb", "bbbbb", 6, 2, 12),
            ("aaabb", "aabbb", "bbbbb", 12, 2, 24),
            ("aabbb", "abbbb", "bbbbb", 24, 2, 48),
            ("abbbb", "bbbbb", "bbbbb", 48, 2, 96),
            ("bbbbb", None, "bbbbb", 96, 2, None),
            ("bbbbc", None, "bbbbc", 49, 1, None),
            ("house", "mouse", "mouse", 3, 2, 6),
            ("mouse", None, "mouse", 6, 2, None),
            ("Éouse", None, "Éouse", 6, 2, None),
            ("alone", None, "alone", 3, 0, None),
        ],
    )
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(grouped_df, dominance=1)


def test_lowercases_only_ascii_letters(spark):
    docs_df = make_documents_df(
        spark, [(1, "ÜBER-Maß, A×b2c Kelvin İs"), (None, "Who"), (3, None)]
    )
    expected = [
        (1, "Über"),
        (1, "maß"),
        (1, "a×b"),
        (1, "c"),
        (1, "elvin"),
        (1, "s"),
        (None, "who"),
    ]
    assert_same_rows(word_occurrences(docs_df), expected)
