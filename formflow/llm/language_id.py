"""Identify languages by rank-order profiles, per Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994).

A profile lists the most frequent character n-grams of length one to three in descending frequency, with ties broken
by code point order. Texts are lowercased, and the separators between words are collapsed to a single space.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formflow.llm.words import make_text_udf, iter_text_chunks

UNDETERMINED = "und"
# Profiles are sent to every task, so reject label columns with implausibly high cardinality.
MAX_LANGUAGES = 2000

# A code point takes 21 bits, so up to three are packed into one int64, zero-padded on the right.
_BITS = 21
_SHIFTS = (2 * _BITS, _BITS, 0)
_SPACE = ord(" ")
_TRAINING_SLICE_BYTES = 2 << 20
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


def learn_profiles(
    training_df: DataFrame, size: int = 1000, max_languages: int = MAX_LANGUAGES
) -> dict[str, list[str]]:
    """Return the ``size`` most frequent n-grams for each ``lang``, counted over all of its texts.

    Rows with a null ``lang`` or no letters are ignored. Duplicate rows are counted each time.
    Raises ``ValueError`` if ``lang`` has more than ``max_languages`` distinct values.
    """
    labeled_df = training_df.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), "text"
    )
    partial_counts_df = labeled_df.mapInArrow(
        _count_by_language, "lang string, gram long, count long"
    )
    totals_df = partial_counts_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    ranked_df = totals_df.withColumn("rank", rank).filter(F.col("rank") <= size)
    profiles_df = ranked_df.groupBy("lang").agg(
        F.expr("sort_array(collect_list(struct(rank, gram))).gram")
    )
    rows = profiles_df.take(max_languages + 1)
    if len(rows) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values. Raise max_languages if that is meant."
        )
    return {
        lang: [_decode_ngram(ngram) for ngram in ngrams]
        for lang, ngrams in sorted(rows)
    }


def identify_languages(
    docs_df: DataFrame, profiles: Mapping[str, Sequence[str]], size: int = 300
) -> DataFrame:
    """Return ``doc_id``, the nearest language ``lang_pred`` and a ``score`` in [0, 1] per row, including duplicates.

    Each of a text's ``size`` most frequent n-grams adds its rank difference to the distance, or a penalty if it is
    missing from the language profile. The penalty is the longest profile's length, and at least ``size``. The score is
    1 - distance / maximum possible distance. Ties go to the first language in code point order. If the text has no
    letters or ``profiles`` is empty, the result is ``und`` with a score of 0.
    """
    languages = sorted(profiles)
    penalty = max([size, *map(len, profiles.values())])
    entries = [
        (_encode_ngram(ngram), lang_id, rank)
        for lang_id, lang in enumerate(languages)
        for rank, ngram in enumerate(profiles[lang])
    ]
    index = np.array(sorted(entries), np.int64).reshape(-1, 3).T.copy()

    def predict_language(code_points: np.ndarray) -> tuple[str, float]:
        if not len(code_points) or not languages:
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(code_points)
        doc_profile = ngrams[np.argsort(-counts, kind="stable")[:size]]
        distances = _out_of_place_distances(doc_profile, index, len(languages), penalty)
        return languages[distances.argmin()], 1 - distances.min() / (
            penalty * len(doc_profile)
        )

    predict_udf = make_text_udf(
        lambda texts: pa.array(
            map(predict_language, _to_code_points(texts)), _PREDICTION_TYPE
        ),
        _PREDICTION_TYPE,
    )
    return docs_df.select("doc_id", predict_udf("text").alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def _out_of_place_distances(
    doc_profile: np.ndarray, index: np.ndarray, num_languages: int, penalty: int
) -> np.ndarray:
    """Compute the distance to every language, using only the sorted index entries that match a document n-gram."""
    ngrams, lang_ids, lang_ranks = index
    match_starts = np.searchsorted(ngrams, doc_profile)
    match_counts = np.searchsorted(ngrams, doc_profile, "right") - match_starts
    doc_ranks = np.repeat(np.arange(len(doc_profile)), match_counts)
    entry_idx = (
        np.arange(len(doc_ranks))
        + (match_starts + match_counts - np.cumsum(match_counts))[doc_ranks]
    )
    return penalty * len(doc_profile) - np.bincount(
        lang_ids[entry_idx],
        penalty - np.abs(lang_ranks[entry_idx] - doc_ranks),
        num_languages,
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for _, texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang)),
                _TRAINING_SLICE_BYTES,
            ):
                ngrams, counts = _count_ngrams(np.concatenate(_to_code_points(texts)))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )


def _to_code_points(texts: list[bytes]) -> list[np.ndarray]:
    """Convert each text to lowercase code points, with single spaces around words and two trailing zeros.

    A text with no letters yields an empty array.
    """
    decoded = [text.decode(errors="replace") for text in texts]
    padded = [f" {text} " if any(map(str.isalpha, text)) else "" for text in decoded]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    char_map = np.bincount(code_points)
    for code_point in np.flatnonzero(char_map):
        char_map[code_point] = (
            ord(chr(code_point).lower()[0])
            if unicodedata.category(chr(code_point))[0] in "LM"
            else _SPACE
        )

    def collapse_spaces_and_pad(text: np.ndarray) -> np.ndarray:
        in_word = text != _SPACE
        return (
            np.concatenate([text[:1], text[1:][in_word[1:] | in_word[:-1]], [0, 0]])
            if len(text)
            else text
        )

    return [
        collapse_spaces_and_pad(text)
        for text in np.split(
            char_map[code_points], np.cumsum([len(text) for text in padded])[:-1]
        )
    ]


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in code point order and their counts. Shorter n-grams come from trigram prefixes."""
    trigrams, counts = np.unique(
        code_points[:-2] << 2 * _BITS | code_points[1:-1] << _BITS | code_points[2:],
        return_counts=True,
    )
    is_complete = np.ones(len(trigrams), bool)
    ngrams = []
    weights = []
    for shift in _SHIFTS:
        is_complete &= (trigrams >> shift) % (1 << _BITS) != 0
        ngrams.append(trigrams[is_complete] >> shift << shift)
        weights.append(counts[is_complete])
    distinct_ngrams, inverse_idx = np.unique(
        np.concatenate(ngrams), return_inverse=True
    )
    return distinct_ngrams, np.bincount(inverse_idx, np.concatenate(weights)).astype(
        np.int64
    )


def _encode_ngram(ngram: str) -> int:
    return sum(ord(char) << shift for char, shift in zip(ngram, _SHIFTS))


def _decode_ngram(ngram: int) -> str:
    return "".join(chr((ngram >> shift) % (1 << _BITS)) for shift in _SHIFTS).rstrip(
        "\0"
    )
