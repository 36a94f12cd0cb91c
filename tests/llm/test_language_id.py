import zlib
from collections import Counter, defaultdict

import pytest

from formflow.llm.language_id import identify_languages, learn_profiles
from formflow.llm.queries import document_languages
from tests.llm.brute_force import character_ngrams, ngram_profile
from tests.llm.corpus import index_by_doc_id, make_documents_df, read_table_rows

EXAMPLES = [
    (1, "The weather is fine, and the other thing is that it's THURSDAY.", "en"),
    (2, "Schönes Wetter heute; ich möchte nicht zur Schule gehen!", "de"),
    (3, "Ich schreibe schnell 42 Briefe.", "de"),
    (4, "आज मौसम अच्छा है", "hi"),
    (5, "zzz zzz zzz", None),
    (6, None, "fr"),
]


def test_identifies_language_of_held_out_documents(result_of, sample_dir):
    predictions = index_by_doc_id(result_of(document_languages, sample_dir))
    held_out = [
        row
        for row in read_table_rows(sample_dir)
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    assert sum(
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    ) >= 0.98 * len(held_out)
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_query_fits_on_training_folds_only(result_of, sample_dir):
    rows = read_table_rows(sample_dir)
    predictions = index_by_doc_id(result_of(document_languages, sample_dir))
    counts_by_lang = defaultdict(Counter)
    for row in rows:
        counts_by_lang[row["lang"]].update(
            {}
            if predictions[row["doc_id"]]["held_out"]
            else character_ngrams(row["text"])
        )
    ranks_by_lang = {
        lang: {ngram: rank for rank, ngram in enumerate(ngram_profile(counts, 1000))}
        for lang, counts in counts_by_lang.items()
    }
    for row in rows:
        if doc_profile := ngram_profile(character_ngrams(row["text"]), 300):
            distance, lang = min(
                (
                    sum(
                        abs(rank - lang_ranks.get(ngram, rank + 1000))
                        for rank, ngram in enumerate(doc_profile)
                    ),
                    lang,
                )
                for lang, lang_ranks in ranks_by_lang.items()
            )
            actual = predictions[row["doc_id"]]
            assert (actual["lang_pred"], actual["score"]) == (
                lang,
                pytest.approx(1 - distance / (1000 * len(doc_profile))),
            )


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 values"):
        learn_profiles(make_documents_df(spark, EXAMPLES), max_languages=2)


def test_profiles_and_distances_match_brute_force(spark):
    profiles = learn_profiles(make_documents_df(spark, EXAMPLES), size=40)
    for lang in ("de", "en", "hi"):
        ngram_counts = sum(
            (
                character_ngrams(text)
                for _, text, doc_lang in EXAMPLES
                if doc_lang == lang
            ),
            Counter(),
        )
        assert profiles[lang] == ngram_profile(ngram_counts, 40)
    assert list(profiles) == ["de", "en", "hi"]

    texts = [
        "the other weather",
        "SCHNELL zur Schule",
        "मौसम",
        "q",
        "ch " * 3 + "the thing " * 20_000,
    ]
    predictions = index_by_doc_id(
        identify_languages(
            make_documents_df(spark, enumerate(texts)), profiles, size=25
        )
    )
    for doc_id, text in enumerate(texts):
        doc_profile = ngram_profile(character_ngrams(text), 25)
        distance, lang = min(
            (
                sum(
                    (
                        abs(rank - lang_profile.index(ngram))
                        if ngram in lang_profile
                        else 40
                    )
                    for rank, ngram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, lang_profile in profiles.items()
        )
        assert predictions[doc_id]["lang_pred"] == lang
        assert predictions[doc_id]["score"] == pytest.approx(
            1 - distance / (40 * len(doc_profile))
        )


def test_handles_ties_and_texts_without_letters(spark):
    docs = make_documents_df(spark, enumerate(["abc", "12 + 3 = 15 _ ́", "", None]))
    predictions = identify_languages(docs, {"b": ["a", "b"], "a": ["a", "b"]})
    assert [row.lang_pred for row in sorted(predictions.collect())] == [
        "a",
        "und",
        "und",
        "und",
    ]
    assert {row.lang_pred for row in identify_languages(docs, {}).collect()} == {"und"}
