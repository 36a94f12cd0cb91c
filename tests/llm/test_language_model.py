import math
import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from formflow.llm import bigram_grid, seating
from formflow.llm.bigram_grid import pack, pack_tokens, unpack, unpack_tokens
from formflow.llm.language_model import PitmanYorPrior, SamplerConfig, score_texts
from formflow.llm.queries import language_model_scores
from tests.llm.brute_force import tokens_of, unigram_scores
from tests.llm.corpus import index_by_doc_id, make_documents_df, read_table_rows

SHORT_CHAIN = SamplerConfig(
    PitmanYorPrior(0.6, 2.0), PitmanYorPrior(0.5, 1.0), burn_in=1, samples=4
)


class ReferenceSampler:
    """Standard Chinese restaurant process Gibbs sampler that tracks every table and reseats one customer at a time."""

    def __init__(self, prior, rng, parent=None, uniform=None):
        self.prior = prior
        self.chance = rng
        self.parent = parent
        self.uniform = uniform
        self.tables = defaultdict(list)

    def new_table_weight(self, word):
        base_prob = self.parent.predict(word) if self.parent else self.uniform
        return (
            self.prior.strength
            + self.prior.discount * sum(map(len, self.tables.values()))
        ) * base_prob

    def predict(self, word):
        discounted_count = sum(size - self.prior.discount for size in self.tables[word])
        return (discounted_count + self.new_table_weight(word)) / (
            self.prior.strength + sum(map(sum, self.tables.values()))
        )

    def enter(self, word):
        tables = self.tables[word]
        weights = [
            *(size - self.prior.discount for size in tables),
            self.new_table_weight(word),
        ]
        [table] = self.chance.choices(range(len(weights)), weights)
        if table == len(tables):
            tables.append(0)
            if self.parent:
                self.parent.enter(word)
        tables[table] += 1

    def leave(self, word):
        tables = self.tables[word]
        [table] = self.chance.choices(range(len(tables)), tables)
        tables[table] -= 1
        if not tables[table]:
            del tables[table]
            if self.parent:
                self.parent.leave(word)


def bigrams(text):
    tokens = tokens_of(text)
    return list(zip(["", *tokens], tokens))


def generate_markov_texts(count):
    rng, texts = random.Random(0), []
    for _ in range(count):
        words = [0]
        for _ in range(20):
            words.append(
                (words[-1] + 1) % 30
                if rng.random() < 0.5
                else int(rng.paretovariate(0.8)) % 30
            )
        texts.append(" ".join(f"w{word}" for word in words))
    return texts


def test_counts_and_unigram_scores_are_exact(result_of, corpus_dir):
    rows = read_table_rows(corpus_dir)
    scored = index_by_doc_id(result_of(language_model_scores, corpus_dir))
    held_out = {
        row["doc_id"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2
    }
    train_texts = [row["text"] for row in rows if row["doc_id"] not in held_out]
    for row, expected in zip(
        rows, unigram_scores(train_texts, [row["text"] for row in rows])
    ):
        actual = scored[row["doc_id"]]
        assert actual["held_out"] == (row["doc_id"] in held_out)
        assert (
            actual["n_tokens"],
            actual["n_known"],
            actual["train_tokens"],
        ) == expected[:3]
        assert actual["base_score"] == pytest.approx(expected[3], rel=1e-10)
        assert actual["score"] < 0 and actual["perplexity"] == pytest.approx(
            10 ** (-actual["score"] / actual["n_tokens"])
        )


def test_held_out_scores_match_sequential_sampler(spark, monkeypatch):
    texts = generate_markov_texts(70)
    rng = random.Random(1)
    train_bigrams = [pair for text in texts[:60] for pair in bigrams(text)]
    parent = ReferenceSampler(
        SHORT_CHAIN.parent,
        rng,
        uniform=1 / (len({word for _, word in train_bigrams}) + 1),
    )
    context_samplers = defaultdict(
        lambda: ReferenceSampler(SHORT_CHAIN.contexts, rng, parent)
    )
    mean_probs = defaultdict(float)
    for sweep in range(110):
        for context, word in train_bigrams:
            if sweep:
                context_samplers[context].leave(word)
            context_samplers[context].enter(word)
        for context, word in (
            {pair for text in texts[60:] for pair in bigrams(text)}
            if sweep >= 10
            else ()
        ):
            mean_probs[context, word] += context_samplers[context].predict(word) / 100

    docs = make_documents_df(spark, enumerate(texts))
    scored = index_by_doc_id(
        score_texts(docs, F.col("doc_id") < 60, SHORT_CHAIN, cell_bytes=250)
    )
    for doc_id in range(60, 70):
        expected = sum(math.log10(mean_probs[pair]) for pair in bigrams(texts[doc_id]))
        assert scored[doc_id]["score"] == pytest.approx(expected, rel=0.03)
    assert (
        sum(
            scored[doc_id]["score"] - scored[doc_id]["base_score"]
            for doc_id in range(60, 70)
        )
        > 30
    )

    # Scores must not depend on partitioning, block size or routing through a coarser grid.
    monkeypatch.setattr(bigram_grid, "_DIRECT_SIDE", 2)
    monkeypatch.setattr(bigram_grid, "_BLOCK_TOKENS", 100)
    rescored = index_by_doc_id(
        score_texts(
            docs.repartition(5), F.col("doc_id") < 60, SHORT_CHAIN, cell_bytes=250
        )
    )
    assert all(rescored[doc_id] == pytest.approx(row) for doc_id, row in scored.items())


def test_skewed_bigram_is_scored_across_splits(spark):
    texts = [*generate_markov_texts(20), *["la " * 200] * 20, None]
    docs = make_documents_df(spark, [*enumerate(texts), (0, texts[0])]).repartition(4)
    scored = sorted(
        score_texts(
            docs, sampler=SamplerConfig(burn_in=0, samples=1), cell_bytes=1000
        ).collect()
    )
    expected = unigram_scores([texts[0], *texts], [texts[0], *texts])
    assert [row[1:5] for row in scored] == [pytest.approx(row) for row in expected]


def test_empty_training_set_gives_perplexity_of_one(spark):
    scored = score_texts(
        make_documents_df(spark, [(1, "a b")]),
        F.lit(None),
        SamplerConfig(burn_in=0, samples=1),
    )
    assert scored.collect() == [(1, 3, 0, 0, 0.0, 0.0, 1.0)]


def test_stirling_numbers_sum_seating_arrangement_weights():
    # With three customers, the total weight is (1 - d)(2 - d) for one table, 3(1 - d) for two and 1 for three.
    assert np.exp(seating.log_stirling(3, 0.25)[3]) == pytest.approx(
        [0, 0.75 * 1.75, 3 * 0.75, 1]
    )


@pytest.mark.parametrize(
    "customers, weight",
    [
        *product(
            [2, 40, seating.MAX_TABULATED_CUSTOMERS + 1, 512],
            [0.01, 3.0, 30.0, 200.0, 1e6],
        ),
        (2000, 3.0),
        (2000, 30.0),
    ],
)
@pytest.mark.parametrize("discount", [0.3, 0.9])
def test_sampled_table_counts_follow_conditional_distribution(
    customers, weight, discount
):
    log_weights = seating.log_stirling(customers, discount)[customers] + np.arange(
        customers + 1
    ) * math.log(weight)
    cumulative_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
    samples = seating.sample_tables(
        np.full(4000, customers),
        np.full(4000, weight),
        discount,
        np.random.default_rng(0),
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert (
        np.abs(
            np.cumsum(np.bincount(samples, minlength=customers + 1)) / 4000
            - cumulative_weights / cumulative_weights[-1]
        ).max()
        < 0.03
    )


@pytest.mark.parametrize("values", [[], [0], [255, 256, 3], [7, 2**40, 2**63 - 1]])
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values
    tokens = np.array([*sorted(values), 2**64 - 1], np.uint64)
    assert unpack_tokens(pack_tokens(tokens)).tolist() == tokens.tolist()
