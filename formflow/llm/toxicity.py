"""Score texts for toxicity with a small recurrent network that is trained on labelled documents.

A text is cut into overlapping windows of words, all of which are scored. A bidirectional GRU reads each window,
attention pools its states into one logit, and a smooth maximum over the windows gives the text's score.

Each word enters as a word and as characters, so that an unseen inflection of a known insult still counts. Both come as
a learned embedding, and as log ratios of how many toxic and other examples have the word or one of its n-grams.
Those ratios let a few dozen toxic examples suffice. In training, an example only sees ratios counted without it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formflow.llm.documents import bounded_sample, whole_row, workspace
from formflow.llm.recurrent import Adam, Weights, initial_weights, read_windows, sigmoid
from formflow.llm.words import ALPHANUMERIC, per_text, scramble, split_words

WINDOW_WORDS = 48
WINDOW_STRIDE = 36

# These fix the size of a model, which is broadcast, at about 11 MB.
_RATIO_BITS = 20
_EMBEDDING_BITS = 12
_EMBEDDING_SIZE = 4
_HIDDEN_SIZE = 12
# The word itself, its beginnings, its endings, and its runs of five and of three bytes.
_KINDS = 5
_AFFIX_BYTES = 12
_EMBEDDED_KINDS = {"words": 0, "characters": 4}

# Arrays for this many windows or vocabulary entries stay in the processor's cache.
_WINDOWS_AT_ONCE = 512
_ENTRIES_AT_ONCE = 4096

_FOLDS = 5
_NEGLIGIBLE = 1e-6
_CLEAR_RATIO = 3
# At 0 many harmless windows would add up to a toxic text. At 1 they would drown a toxic passage.
_LENGTH_DISCOUNT = 0.75
# A ratio starts from this many imagined examples that speak for neither label.
_PRIOR_EXAMPLES = 8
_VERDICT = pa.struct(
    {"score": pa.float64(), "worst_start": pa.int64(), "worst_end": pa.int64()}
)


class Training(NamedTuple):
    """The model learns from at most ``max_examples`` whole texts of ``max_bytes`` in all, up to half for each label."""

    max_examples: int = 8000
    max_bytes: int = 8 << 20
    steps: int = 100
    batch_examples: int = 32
    rate: float = 0.02
    embedding_decay: float = 0.3
    seed: int = 0


class ToxicityModel(NamedTuple):
    """The trained ``weights``, and the log ratio of each hashed word and n-gram."""

    weights: Weights
    ratios: np.ndarray


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, training: Training = Training()
) -> ToxicityModel:
    """Train on the documents that have a ``toxic`` of 0 or 1 in ``labels``. Labels with a null are passed over.

    A text counts once per label, however many copies it has. Without examples of both labels, all texts get the same
    score: the share of toxic labels, smoothed so that it is below a half if there are none.
    """
    known = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)").selectExpr(
        "doc_id", "int(toxic) AS toxic"
    )
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    each = training.max_examples // 2
    with workspace(docs.sparkSession) as scratch:
        known = scratch.store(known.distinct())
        totals = Counter(dict(known.groupBy("toxic").count().collect()))
        clean, toxic = (
            bounded_sample(known.filter(F.col("toxic") == label), each, training.seed)
            for label in (0, 1)
        )
        draw = F.xxhash64(F.lit(training.seed), "text", "toxic").alias("draw")
        examples = scratch.store(
            texts.join(F.broadcast(clean.union(toxic)), "doc_id").select(
                draw, "text", "toxic"
            )
        )
        sample = _within_budget(examples, training).toArrow().sort_by("draw")
    prior_odds = (totals[1] + 0.5) / (totals[0] + 1)
    return fit(
        sample["text"].cast(pa.large_binary()).to_pylist(),
        sample["toxic"].to_numpy(),
        prior_odds,
        training,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each row's ``doc_id``, ``score`` from 0 to 1, and its worst window as code points ``worst_start:worst_end``.

    The score depends on the text alone. A text without words, null included, is read as one blank window at 0:0.
    """
    return docs.select("doc_id", _verdict(docs, model)("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """The rows that score below the threshold, with all their columns."""
    judged = docs.select(whole_row(), _verdict(docs, model)("text").alias("verdict"))
    return judged.filter(F.col("verdict.score") < threshold).select("row.*")


class Reading:
    """Some texts as the network sees them: a lower-case vocabulary with hashed n-grams, and windows of its entries."""

    def __init__(self, texts: list[bytes]):
        # İ is the one capital whose lower case has two code points, which would shift all positions after it.
        self.texts = [
            text.decode(errors="replace").replace("İ", "i").lower().encode()
            for text in texts
        ]
        self.words = words = split_words(self.texts, ALPHANUMERIC, lower=False)
        encoded = pa.array(words.hashes).dictionary_encode()
        self.size = len(encoded.dictionary)
        # The entry after the last one is the blank that fills up short windows.
        self.entries = np.append(encoded.indices.to_numpy(), np.int32(self.size))
        self._examples = np.zeros(self.size, np.int64)
        self._examples[self.entries[:-1]] = np.arange(len(words.hashes))

        beyond_first = np.maximum(np.diff(words.bounds) - WINDOW_WORDS, 0)
        self.window_counts = 1 - beyond_first // -WINDOW_STRIDE
        self.first_windows = np.cumsum(self.window_counts) - self.window_counts
        text, number = _enumerated(self.window_counts)
        self.starts = words.bounds[text] + np.minimum(
            number * WINDOW_STRIDE, beyond_first[text]
        )
        self.ends = np.minimum(self.starts + WINDOW_WORDS, words.bounds[text + 1])

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry at each step of the chosen windows, and whether the step counts."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        present = self.starts[chosen] + steps < self.ends[chosen]
        return self.entries[
            np.where(present, self.starts[chosen] + steps, -1)
        ], present | (steps == 0)

    def features(self, chosen: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each kind, the buckets of all features of the chosen entries, and where each entry's own begin."""
        words = self.words
        examples = self._examples[chosen]
        lengths = words.ends[examples] - words.starts[examples]
        firsts, (entry, offset) = np.cumsum(lengths) - lengths, _enumerated(lengths)
        left = lengths[entry] - offset
        eights = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=(1,))
        eights = eights[words.starts[examples][entry] + offset]

        def running_hash(places: np.ndarray) -> np.ndarray:
            placed = scramble((eights & 0xFF) + (places.astype(np.uint64) << 8))
            return np.cumulative_sum(
                placed * (places < _AFFIX_BYTES), include_initial=True
            )

        from_start = running_hash(offset)
        from_end = running_hash(left - 1)
        beginnings = from_start[1:] - from_start[firsts][entry]
        endings = from_end[firsts + lengths][entry] - from_end[:-1]
        runs = (
            scramble(eights << (64 - 8 * np.minimum(left, width)).astype(np.uint64))
            for width in (5, 3)
        )
        per_byte = [
            (_bucket(hashes), firsts) for hashes in (beginnings, endings, *runs)
        ]
        return [(_bucket(words.hashes[examples]), np.arange(len(chosen))), *per_byte]


def judge_texts(model: ToxicityModel, texts: list[bytes]) -> pa.Array:
    """The score and the worst window of each text."""
    reading = Reading(texts)
    vocabulary = _vocabulary(model, reading, np.arange(reading.size))
    logits = _window_logits(
        model.weights, reading, vocabulary, np.arange(len(reading.starts))
    )
    scores = sigmoid(
        _pooled(logits, reading.window_counts)[0] @ model.weights["pooling"]
    )
    worst = np.lexsort((-logits, _enumerated(reading.window_counts)[0]))[
        reading.first_windows
    ]
    spans = np.zeros((2, len(texts)), np.int64)
    text_start = 1
    for number, (text, first, end) in enumerate(
        zip(reading.texts, reading.starts[worst], reading.ends[worst])
    ):
        if end > first:
            places = (
                reading.words.starts[first] - text_start,
                reading.words.ends[end - 1] - text_start,
            )
            spans[:, number] = [
                len(text[:place].decode(errors="replace")) for place in places
            ]
        text_start += len(text) + 1
    return pa.StructArray.from_arrays([scores, *spans], fields=list(_VERDICT))


def fit(
    texts: list[bytes],
    toxic: np.ndarray,
    prior_odds: float,
    training: Training = Training(),
) -> ToxicityModel:
    """Minimise the cross entropy on batches that are half toxic, then shift the scores to the odds among all labels."""
    chance = np.random.default_rng(training.seed)
    weights = initial_weights(
        _KINDS + len(_EMBEDDED_KINDS) * _EMBEDDING_SIZE, _HIDDEN_SIZE, chance
    )
    weights |= {
        name: np.zeros((1 << _EMBEDDING_BITS, _EMBEDDING_SIZE), np.float32)
        for name in _EMBEDDED_KINDS
    }
    weights["pooling"] = np.zeros(2, np.float32)
    ratios = np.zeros((_KINDS, 1 << _RATIO_BITS), np.float16)
    if len(set(toxic)) == 2:
        texts, toxic = _with_short_examples(texts, toxic)
        by_label = [np.flatnonzero(toxic == label) for label in (0, 1)]
        reading = Reading(texts)
        folds = np.where(toxic, np.cumsum(toxic), np.cumsum(1 - toxic)) % _FOLDS
        *without_fold, ratios = _count_ratios(reading, toxic, folds)
        weights["pooling"][0], optimiser = 1, Adam(weights)
        for step in range(training.steps):
            fold, pace = step % _FOLDS, min(1, 2 * (1 - step / training.steps))
            pools = [
                own if len(own := examples[folds[examples] == fold]) else examples
                for examples in by_label
            ]
            batch = np.concatenate(
                [chance.choice(pool, training.batch_examples // 2) for pool in pools]
            )
            _, gradients = loss_and_gradients(
                ToxicityModel(weights, without_fold[fold]), reading, batch, toxic
            )
            optimiser.step(gradients, training.rate * pace)
            for name in _EMBEDDED_KINDS:
                weights[name] *= 1 - training.embedding_decay * pace
    weights["pooling"][1] += math.log(prior_odds)
    return ToxicityModel(weights, ratios.copy())


def loss_and_gradients(
    model: ToxicityModel, reading: Reading, batch: np.ndarray, toxic: np.ndarray
) -> tuple[float, Weights]:
    """The mean cross entropy of the texts in the batch, and its gradient at every weight.

    The windows that bear on the loss are read a second time, a few at once, so long texts need no more memory.
    """
    weights, (texts, repeats) = model.weights, np.unique(batch, return_counts=True)
    text, number = _enumerated(reading.window_counts[texts])
    windows = reading.first_windows[texts][text] + number
    vocabulary = _vocabulary(
        model, reading, np.setdiff1d(reading.windows(windows)[0], reading.size)
    )
    summary, shares = _pooled(
        _window_logits(weights, reading, vocabulary, windows),
        reading.window_counts[texts],
    )
    logits = summary @ weights["pooling"]
    portions = repeats / len(batch)
    at_logits = (sigmoid(logits) - toxic[texts]) * portions
    at_windows = (at_logits[text] * weights["pooling"][0] * shares).astype(
        vocabulary.dtype
    )

    gradients = {name: np.zeros_like(values) for name, values in weights.items()} | {
        "pooling": at_logits @ summary
    }
    for chosen in _in_pieces(
        np.flatnonzero(np.abs(at_windows) > _NEGLIGIBLE), _WINDOWS_AT_ONCE
    ):
        entries, present = reading.windows(windows[chosen])
        _, backward = read_windows(
            weights, vocabulary.take(entries, axis=0).mT, present
        )
        at_network, at_inputs = backward(at_windows[chosen])
        for name, gradient in (
            at_network | _at_embeddings(reading, entries, at_inputs.mT)
        ).items():
            gradients[name] += gradient
    return (
        float((np.logaddexp(0, logits) - toxic[texts] * logits) @ portions),
        gradients,
    )


def _verdict(docs: DataFrame, model: ToxicityModel):
    # Plain arrays, since executors need not be able to import the model's class.
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return per_text(
        lambda texts: judge_texts(ToxicityModel(*shared.value), texts), _VERDICT
    )


def _within_budget(examples: DataFrame, training: Training) -> DataFrame:
    """Distinct examples in the order of their ``draw``. One that no longer fits its label's bytes is passed over."""
    sizes = (
        examples.select("draw", "toxic", F.octet_length("text"))
        .distinct()
        .orderBy("draw")
    )
    room, chosen = [training.max_bytes // 2] * 2, []
    for draw, toxic, size in sizes.take(training.max_examples):
        if size <= room[toxic]:
            room[toxic] -= size
            chosen.append(draw)
    draws = examples.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(chosen, pa.int64())})
    )
    return examples.join(F.broadcast(draws), "draw").distinct()


def _with_short_examples(
    texts: list[bytes], toxic: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Any part of a harmless text is harmless. Such parts show what few labelled texts do: nearly blank windows."""
    harmless = [text for text, label in zip(texts, toxic) if not label][::8]
    parts = [
        b" ".join(text.split()[:count])
        for text, count in zip(harmless, cycle((0, 1, 4, 16)))
    ]
    return texts + parts, np.pad(toxic, (0, len(parts)))


def _count_ratios(reading: Reading, toxic: np.ndarray, folds: np.ndarray) -> np.ndarray:
    """The table of log ratios without each fold in turn, and last with all of them."""
    text, entry = np.divmod(
        np.unique(reading.words.owners << 32 | reading.entries[:-1]), 1 << 32
    )
    uses = np.zeros((_FOLDS, 2, reading.size), np.float32)
    np.add.at(uses, (folds[text], toxic[text], entry), 1)
    prior = _PRIOR_EXAMPLES * (uses.sum(axis=(0, 2))[:, None] + 1) / (uses.sum() + 2)
    parts = [
        (part, reading.features(part))
        for part in _in_pieces(np.arange(reading.size), _ENTRIES_AT_ONCE)
    ]
    ratios = np.zeros((_FOLDS + 1, _KINDS, 1 << _RATIO_BITS), np.float16)
    for kind in range(_KINDS):
        counts = np.zeros((_FOLDS + 1, 2, 1 << _RATIO_BITS), np.float32)
        for part, features in parts:
            buckets, firsts = features[kind]
            owners = np.repeat(part, np.diff(firsts, append=len(buckets)))
            for group in np.ndindex(_FOLDS, 2):
                np.add.at(counts[group], buckets, uses[group][owners])
        everywhere = counts.sum(axis=0)
        for table, left_out in zip(ratios, counts):
            table[kind] = np.diff(np.log1p((everywhere - left_out) / prior), axis=0)
    return ratios


def _vocabulary(
    model: ToxicityModel, reading: Reading, needed: np.ndarray
) -> np.ndarray:
    """The input of each needed entry: its largest ratio of each kind, then its mean embeddings. All others are 0."""
    from_input = model.weights["from_input"]
    vocabulary = np.zeros((reading.size + 1, from_input.shape[-1]), from_input.dtype)
    for part in _in_pieces(needed, _ENTRIES_AT_ONCE):
        features, columns = reading.features(part), []
        for ratios, (buckets, firsts) in zip(model.ratios, features):
            # Squaring lets the many weak ratios fade.
            strongest = (
                np.maximum.reduceat(ratios[buckets].astype(np.float32), firsts)
                / _CLEAR_RATIO
            )
            columns.append(strongest * np.abs(strongest))
        for name, kind in _EMBEDDED_KINDS.items():
            buckets, firsts = features[kind]
            sums = np.add.reduceat(
                model.weights[name].take(buckets % (1 << _EMBEDDING_BITS), axis=0),
                firsts,
            )
            columns.append(sums / np.diff(firsts, append=len(buckets))[:, None])
        vocabulary[part] = np.column_stack(columns)
    return vocabulary


def _at_embeddings(
    reading: Reading, entries: np.ndarray, at_inputs: np.ndarray
) -> Weights:
    used, places = np.unique(entries[entries < reading.size], return_inverse=True)
    at_entries = _sums(places, at_inputs[entries < reading.size][:, _KINDS:], len(used))
    features, gradients = reading.features(used), {}
    for (name, kind), at_means in zip(
        _EMBEDDED_KINDS.items(), np.hsplit(at_entries, len(_EMBEDDED_KINDS))
    ):
        buckets, firsts = features[kind]
        sizes = np.diff(firsts, append=len(buckets))
        at_features = np.repeat(at_means / sizes[:, None], sizes, axis=0)
        gradients[name] = _sums(
            buckets % (1 << _EMBEDDING_BITS), at_features, 1 << _EMBEDDING_BITS
        )
    return gradients


def _window_logits(
    weights: Weights, reading: Reading, vocabulary: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    pieces = map(reading.windows, _in_pieces(windows, _WINDOWS_AT_ONCE))
    logits = [
        read_windows(weights, vocabulary.take(entries, axis=0).mT, present)[0]
        for entries, present in pieces
    ]
    return np.concatenate(logits, dtype=float)


def _in_pieces(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[first : first + size] for first in range(0, len(values), size))


def _pooled(logits: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text the smooth maximum of its windows, beside a 1 for the bias; per window its share in that maximum."""
    peaks = np.logaddexp.reduceat(logits, np.cumsum(counts) - counts)
    summary = np.column_stack(
        [peaks - _LENGTH_DISCOUNT * np.log(counts), np.ones(len(counts))]
    )
    return summary, np.exp(logits - np.repeat(peaks, counts))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _RATIO_BITS)).astype(np.int32)


def _enumerated(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of these sizes, each member's group and its place within the group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - (np.cumsum(counts) - counts)[group]


def _sums(groups: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    return np.column_stack([np.bincount(groups, column, count) for column in values.T])
