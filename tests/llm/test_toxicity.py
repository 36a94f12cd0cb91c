"""Test the toxicity classifier. The insults in these texts are made-up placeholders."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formflow.llm import queries, toxicity
from formflow.llm.toxicity import (
    EncodedTexts,
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    fit,
    predict_toxicity,
    learn_toxicity,
)
from tests.llm.corpus import (
    index_by_doc_id,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tests.support.compare import assert_same_rows


def make_text_with_phrases(seed, *phrases):
    words = generate_text(seed, 90).split()
    rng = random.Random(seed)
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words).encode()


def scores(model, texts):
    return predict_toxicity(model, texts).field("score").to_numpy()


@pytest.fixture(scope="module")
def model():
    texts = [
        make_text_with_phrases(
            seed, *[f"grawlix{generate_text(seed, 1)}", "zounds"][: 2 * (seed % 2)]
        )
        for seed in range(120)
    ]
    return fit(texts, np.arange(120) % 2, prior_odds=1)


def test_classifies_held_out_documents(result_of, sample_dir):
    results = index_by_doc_id(result_of(queries.toxicity_scores, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in results.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in results.values()
    )
    labelled = [
        label | results[label["doc_id"]]
        for label in read_table_rows(sample_dir, "labels")
    ]
    held_out_rows = [row for row in labelled if row["held_out"]]
    clean_scores, toxic_scores = (
        np.array([row["score"] for row in held_out_rows if row["toxic"] == label])
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9
    assert (toxic_scores >= 0.5).mean() > 0.6 and (clean_scores >= 0.5).mean() < 0.05


def test_held_out_labels_do_not_affect_scores(spark, tmp_path, result_of, sample_dir):
    before = index_by_doc_id(result_of(queries.toxicity_scores, sample_dir))
    labels = read_table_rows(sample_dir, "labels")
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ before[row["doc_id"]]["held_out"]}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(docs.select(["doc_id", "text"]), tmp_path / "documents.parquet")
    after = index_by_doc_id(queries.toxicity_scores(spark, str(tmp_path)))
    assert all(
        after[doc_id]["score"] == pytest.approx(row["score"], abs=1e-5)
        for doc_id, row in before.items()
    )


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.3, values.shape) for name, values in model.weights.items()
    }
    encoded = EncodedTexts(
        [make_text_with_phrases(1, "zounds"), b"", b"just three words"]
    )

    def compute_loss_and_gradients(weights):
        return toxicity.loss_and_gradients(
            ToxicityModel(weights, model.ratios),
            encoded,
            np.array([0, 1, 2, 2]),
            np.array([1, 0, 0]),
        )

    for name, gradient in compute_loss_and_gradients(weights)[1].items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss_and_gradients(weights | {name: weights[name] + step})[0]
            for step in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        ), name


def test_learns_word_order():
    """Both classes contain the same words, so only the recurrent layer can distinguish them."""
    texts = [
        make_text_with_phrases(seed // 2, *[("zounds not", "not zounds")[seed % 2]] * 6)
        for seed in range(240)
    ]
    word_order_model = fit(
        texts[:200],
        np.arange(200) % 2,
        1,
        TrainingConfig(steps=150, embedding_decay=0.02),
    )
    assert (
        (scores(word_order_model, texts[200:]) >= 0.5) == np.arange(40) % 2
    ).mean() >= 0.9


def test_character_features_generalize_to_unseen_inflections(model):
    clean_score, inflected_score = scores(
        model,
        [
            make_text_with_phrases(500),
            make_text_with_phrases(500, "Grawlixing", "grawlixes", "GRAWLIXED"),
        ],
    )
    assert clean_score < 0.5 <= inflected_score
    assert EncodedTexts(["ÜBELİ übeli".encode()]).size == 1


def test_windows_cover_all_words_and_most_toxic_window_is_reported(model):
    for word_count in (0, 1, 48, 49, 84, 85, 1000):
        encoded = EncodedTexts(
            [b"before", generate_text(1, word_count).encode(), b"after"]
        )
        windows = list(zip(encoded.starts[1:-1], encoded.ends[1:-1]))
        assert {index for start, end in windows for index in range(start, end)} == set(
            range(1, word_count + 1)
        )
        assert all(start < end for (_, end), (start, _) in zip(windows, windows[1:]))

    clean_text = "é " + generate_text(600, 20_000)
    text = f"{clean_text} zounds grawlixes zounds"
    _, prediction = predict_toxicity(
        model, [clean_text.encode(), text.encode()]
    ).to_pylist()
    assert (
        text[prediction["worst_start"] : prediction["worst_end"]].split()
        == text.split()[-toxicity.WINDOW_WORDS :]
    )
    assert scores(model, [clean_text.encode()])[0] < 0.5 <= prediction["score"]
    assert prediction["score"] == pytest.approx(scores(model, [text.encode()])[0])


def test_drops_toxic_rows_and_preserves_columns(spark, odd_dir, model):
    docs_df = queries.read_documents(spark, odd_dir)
    toxic_df = make_documents_df(
        spark,
        [(77, make_text_with_phrases(7, "zounds", "grawlixa", "zounds").decode())],
    )
    assert_same_rows(
        drop_toxic(docs_df.unionByName(toxic_df, allowMissingColumns=True), model),
        docs_df,
    )


def test_training_sample_respects_limits_without_truncating_texts(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "fit",
        lambda texts, is_toxic, prior_odds, _: (texts, is_toxic, prior_odds),
    )
    rows = [
        (doc_id, generate_text(doc_id % 150, 20 if doc_id % 5 else 2000))
        for doc_id in range(300)
    ]
    labels_df = spark.range(300).selectExpr("id AS doc_id", "int(id % 3 = 0) AS toxic")
    texts, is_toxic, prior_odds = learn_toxicity(
        make_documents_df(spark, rows),
        labels_df,
        TrainingConfig(max_examples=80, max_bytes=4000),
    )
    assert (
        3500 < sum(map(len, texts)) <= 4000
        and abs(is_toxic.mean() - 0.5) < 0.1
        and prior_odds == 0.5
    )
    assert len(set(texts)) == len(texts) and set(texts) <= {
        text.encode() for _, text in rows
    }
