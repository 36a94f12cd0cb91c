"""Score texts with a hierarchical Pitman-Yor bigram model, after Teh's "Hierarchical Bayesian Language Model" (2006).

The model uses Chinese restaurant process (CRP) terminology. Each context has its own CRP, in which a customer is a
bigram occurrence and a table is a draw from the parent distribution. Each table therefore counts as one customer in
the parent CRP shared by all contexts, whose base distribution is uniform over the vocabulary plus one unknown word.
No word or bigram is pruned.

Bigram counts are partitioned across the cells of ``bigram_grid``. A Gibbs sweep has two steps: each cell resamples
its per-bigram table counts, then each band aggregates those counts and resamples the parent. Each sweep uses the
previous sweep's totals, as is usual in distributed samplers. Only four sums per sweep are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formflow.llm import bigram_grid as grid
from formflow.llm.bigram_grid import Pairs, pack, unpack
from formflow.llm.documents import document_key, workspace
from formflow.llm.seating import sample_tables
from formflow.storage.scratch import ScratchDirectory, materialize

_ROLES = ("context", "word")
_COUNTS = ("n_tokens", "rows", "n_unknown")
_SCORES = ("base_score", "score")
_CELL_SCHEMA = f"cell long, {grid.PAIR_COLUMNS}, customers binary, lone_context binary, lone_word binary, uses long"
_SEATING_SCHEMA = "cell long, tables binary, context_tables binary, word_tables binary"
_TOTALS_SCHEMA = "cell long, role string, totals binary, parent_tables binary, band_total long, band_tables long"


@dataclass(frozen=True)
class PitmanYorPrior:
    """Pitman-Yor hyperparameters. A higher discount or strength gives more weight to the base distribution."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0."
            )

    def new_table_weight(self, total_tables, base_prob):
        return (self.strength + self.discount * total_tables) * base_prob

    def predict(self, customers, tables, total_customers, total_tables, base_prob):
        """Return the predictive probability of a word that has probability ``base_prob`` in the base distribution."""
        weight = (
            customers
            - self.discount * tables
            + self.new_table_weight(total_tables, base_prob)
        )
        return weight / (self.strength + total_customers)


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings: the priors for both levels and the numbers of burn-in and averaged sweeps."""

    contexts: PitmanYorPrior = PitmanYorPrior(discount=0.75, strength=1.0)
    parent: PitmanYorPrior = PitmanYorPrior(discount=0.7, strength=1.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0


class _ParentStats(NamedTuple):
    """Customer and table totals for the parent CRP, and its uniform base probability."""

    customers: int
    tables: int
    uniform: float


def score_texts(
    docs: DataFrame,
    train_filter: Column | None = None,
    sampler: SamplerConfig = SamplerConfig(),
    *,
    cell_bytes: int = 24 << 20,
) -> DataFrame:
    """Train on the rows matching ``train_filter`` (all rows by default) and score every row.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``,
    ``score`` and ``perplexity``. Tokens are whitespace-separated words with A-Z lowercased, plus one end token.
    ``score`` is the log10 probability of the text, with each token's probability averaged over the samples.
    ``base_score`` is the same under an add-one unigram model. ``cell_bytes`` is the target amount of text per cell.

    A null or empty text has only the end token. Duplicate rows each count in training and get the same result.
    With no training data, every token maps to the unknown word and both scores are 0.
    """
    is_training = (
        F.lit(True) if train_filter is None else F.coalesce(train_filter, F.lit(False))
    )
    texts = docs.select(document_key(), "text", is_training.alias("learned"))
    total_bytes = docs.agg(
        F.expr("coalesce(sum(octet_length(text)), 0) + count(*) + 1")
    ).first()[0]
    grid_size = math.ceil(math.sqrt(total_bytes / cell_bytes))

    with workspace(docs.sparkSession) as scratch:
        cells = scratch.store(
            grid.build_count_packets(texts, grid_size)
            .groupBy("cell")
            .applyInArrow(_merge_cell_packets, _CELL_SCHEMA)
        )
        # With one table per customer, the table totals equal the raw context and word counts.
        counts = scratch.store(
            _aggregate_table_counts(
                cells,
                _build_fixed_seating(cells, lambda customers: customers),
                grid_size,
            )
        )
        train_tokens, vocab_size = _sum_band_totals(counts)
        samples, parents = _run_chain(
            cells, grid_size, sampler, 1 / (vocab_size + 1), scratch
        )

        model = reduce(
            lambda left, right: left.unionByName(right, True), [cells, counts, *samples]
        )
        skewed_cells = scratch.store(_find_skewed_cells(cells))
        scorer = _Scorer(sampler, parents, train_tokens + vocab_size + 1)
        partial_scores = scratch.store(
            _score_cells(
                grid.build_occurrence_packets(texts, grid_size),
                model,
                skewed_cells,
                scorer,
            )
        )
        return materialize(_aggregate_by_document(partial_scores, train_tokens))


def _merge_cell_packets(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge a cell's count packets, one batch at a time.

    Most bigrams are singletons, which always have exactly one table and need no sampling. Only repeated bigrams
    are stored individually. Singletons are reduced to the counts in ``lone_context`` and ``lone_word``.
    """
    partials, occurrences = [], 0
    for batch in batches:
        occurrences += sum(batch["uses"].to_pylist())
        partials += [
            (grid.unpack_pairs(row), unpack(row["customers"]))
            for row in batch.to_pylist()
        ]
        contexts = grid.union([pairs.contexts for pairs, _ in partials])
        words = grid.union([pairs.words for pairs, _ in partials])
        partials = [
            (pairs.keys_in(contexts, words), counts) for pairs, counts in partials
        ]
        distinct_keys = grid.union([keys for keys, _ in partials])
        customers = np.zeros(len(distinct_keys), np.int64)
        for keys, counts in partials:
            customers[np.searchsorted(distinct_keys, keys)] += counts
        partials = [
            (Pairs(contexts, words, *np.divmod(distinct_keys, len(words))), customers)
        ]

    [(pairs, customers)] = partials
    is_singleton = customers == 1
    cell = {
        "cell": key[0].as_py(),
        **grid.pack_pairs(
            pairs._replace(
                context_of=pairs.context_of[~is_singleton],
                word_of=pairs.word_of[~is_singleton],
            )
        ),
        "customers": pack(customers[~is_singleton]),
        "lone_context": pack(
            np.bincount(pairs.context_of[is_singleton], minlength=len(pairs.contexts))
        ),
        "lone_word": pack(
            np.bincount(pairs.word_of[is_singleton], minlength=len(pairs.words))
        ),
        "uses": occurrences,
    }
    yield pa.RecordBatch.from_pylist([cell])


def _run_chain(
    cells: DataFrame,
    grid_size: int,
    sampler: SamplerConfig,
    uniform_prob: float,
    scratch: ScratchDirectory,
) -> tuple[list[DataFrame], list[_ParentStats]]:
    """Run the Gibbs chain. Return the post-burn-in seatings and totals, indexed by ``sample``, and parent stats."""
    samples, parents = [], []
    with ScratchDirectory(cells.sparkSession) as burn_in_scratch:
        # Initialise with one table per bigram, which corresponds to Kneser-Ney smoothing.
        initial_seating = _build_fixed_seating(
            cells, lambda customers: np.minimum(customers, 1)
        )
        totals = burn_in_scratch.store(
            _aggregate_table_counts(cells, initial_seating, grid_size)
        )
        parent = _ParentStats(*_sum_band_totals(totals), uniform_prob)
        for sweep in range(sampler.burn_in + sampler.samples):
            store = burn_in_scratch.store if sweep < sampler.burn_in else scratch.store
            seating = store(_resample_seating(cells, totals, sampler, parent, sweep))
            totals = store(
                _aggregate_table_counts(
                    cells,
                    seating,
                    grid_size,
                    _make_parent_sampler(sampler, parent, sweep),
                )
            )
            parent = _ParentStats(*_sum_band_totals(totals), uniform_prob)
            if sweep >= sampler.burn_in:
                samples += [
                    df.withColumn("sample", F.lit(len(parents)))
                    for df in (seating, totals)
                ]
                parents.append(parent)
    return samples, parents


def _build_seating_row(cell: dict, pairs: Pairs, tables: np.ndarray) -> dict:
    """Pack a cell's table counts per repeated bigram, plus per-context and per-word totals that include singletons."""
    row = {"cell": cell["cell"], "tables": pack(tables)}
    for role, token_idx in zip(_ROLES, (pairs.context_of, pairs.word_of)):
        singleton_counts = unpack(cell[f"lone_{role}"])
        row[f"{role}_tables"] = pack(
            singleton_counts + np.bincount(token_idx, tables, len(singleton_counts))
        )
    return row


def _build_fixed_seating(cells: DataFrame, table_count_fn) -> DataFrame:
    def assign_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in (row for batch in batches for row in batch.to_pylist()):
            tables = table_count_fn(unpack(cell["customers"]))
            yield pa.RecordBatch.from_pylist(
                [_build_seating_row(cell, grid.unpack_pairs(cell), tables)]
            )

    return cells.mapInArrow(assign_tables, _SEATING_SCHEMA)


def _resample_seating(
    cells: DataFrame,
    totals: DataFrame,
    sampler: SamplerConfig,
    parent: _ParentStats,
    sweep: int,
) -> DataFrame:
    def resample_cell(cell_data: pa.Table, cell_totals: pa.Table) -> pa.Table:
        [cell], by_role = cell_data.to_pylist(), {
            row["role"]: row for row in cell_totals.to_pylist()
        }
        pairs = grid.unpack_pairs(cell)
        parent_probs = _parent_probabilities(by_role["word"], sampler, parent)[
            pairs.word_of
        ]
        weight = sampler.contexts.new_table_weight(
            unpack(by_role["context"]["totals"])[pairs.context_of], parent_probs
        )
        rng = np.random.default_rng([sampler.seed, sweep, 0, cell["cell"]])
        tables = sample_tables(
            unpack(cell["customers"]), weight, sampler.contexts.discount, rng
        )
        return pa.Table.from_pylist([_build_seating_row(cell, pairs, tables)])

    return (
        cells.groupBy("cell")
        .cogroup(totals.groupBy("cell"))
        .applyInArrow(resample_cell, _SEATING_SCHEMA)
    )


def _make_parent_sampler(sampler: SamplerConfig, parent: _ParentStats, sweep: int):
    def sample_parent_tables(customers: np.ndarray, band: int) -> np.ndarray:
        weight = np.full(
            len(customers),
            sampler.parent.new_table_weight(parent.tables, parent.uniform),
        )
        rng = np.random.default_rng([sampler.seed, sweep, 1, band])
        return sample_tables(customers, weight, sampler.parent.discount, rng)

    return sample_parent_tables


def _parent_probabilities(
    word_totals: dict, sampler: SamplerConfig, parent: _ParentStats
) -> np.ndarray:
    return sampler.parent.predict(
        unpack(word_totals["totals"]), unpack(word_totals["parent_tables"]), *parent
    )


def _aggregate_table_counts(
    cells: DataFrame,
    seating: DataFrame,
    grid_size: int,
    parent_sampler=lambda customers, _: np.minimum(customers, 1),
) -> DataFrame:
    """Return the global table ``totals`` for the tokens of each ``cell`` and ``role``.

    A word's table count is its customer count in the parent, from which ``parent_sampler`` derives ``parent_tables``.
    One row per word band also carries the band's sums of both.
    """

    def group_by_band(df: DataFrame, context_col: str, word_col: str):
        stack_expr = f"stack(2, 'context', cell DIV {grid_size}, {context_col}, 'word', cell % {grid_size}, {word_col})"
        return df.selectExpr("cell", f"{stack_expr} AS (role, band, packed)").groupBy(
            "role", "band"
        )

    def aggregate_band(
        key: tuple[pa.Scalar, ...], vocabularies: pa.Table, tables: pa.Table
    ) -> pa.Table:
        role, band = (part.as_py() for part in key)
        vocabularies, tables = vocabularies.sort_by("cell"), tables.sort_by("cell")
        tokens = [
            grid.unpack_tokens(packed) for packed in vocabularies["packed"].to_pylist()
        ]
        vocabulary = grid.union(tokens)
        indices_by_cell = [
            np.searchsorted(vocabulary, cell_tokens) for cell_tokens in tokens
        ]
        totals = np.zeros(len(vocabulary), np.int64)
        for indices, packed in zip(indices_by_cell, tables["packed"].to_pylist()):
            totals[indices] += unpack(packed)
        rows = [
            {"role": role, "totals": pack(totals[indices])}
            for indices in indices_by_cell
        ]
        if role == "word":
            parent_tables = parent_sampler(totals, band)
            for row, indices in zip(rows, indices_by_cell):
                row["parent_tables"] = pack(parent_tables[indices])
            rows[0].update(
                band_total=int(totals.sum()), band_tables=int(parent_tables.sum())
            )
        columns = {
            "role": pa.string(),
            "totals": pa.binary(),
            "parent_tables": pa.binary(),
        }
        schema = pa.schema(
            {**columns, "band_total": pa.int64(), "band_tables": pa.int64()}
        )
        return pa.Table.from_pylist(rows, schema).append_column("cell", tables["cell"])

    vocabularies = group_by_band(cells, "contexts", "words")
    return vocabularies.cogroup(
        group_by_band(seating, "context_tables", "word_tables")
    ).applyInArrow(aggregate_band, _TOTALS_SCHEMA)


def _sum_band_totals(totals: DataFrame) -> tuple[int, int]:
    customers, tables = totals.agg(F.sum("band_total"), F.sum("band_tables")).first()
    return customers or 0, tables or 0


def _find_skewed_cells(cells: DataFrame) -> DataFrame:
    """Find cells that a very common bigram makes too large for one task. ``shares`` is the number of salt buckets."""
    avg_occurrences = cells.agg(F.avg("uses")).first()[0] or 1
    return cells.select(
        "cell", F.floor(F.col("uses") / avg_occurrences).alias("shares")
    ).filter("shares > 1")


@dataclass(frozen=True)
class _Scorer:
    sampler: SamplerConfig
    parents: list[_ParentStats]
    base_total: int

    def score(self, packets: pa.Table, model: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield each packet's ``task``, ``docs`` and packed per-document sums over the tokens in this cell."""
        rows = {(row["sample"], row["role"]): row for row in model.to_pylist()}
        model_pairs = grid.unpack_pairs(rows[None, None])
        # Append a sentinel entry that represents all singleton bigrams.
        model_keys = np.append(
            model_pairs.keys_in(model_pairs.contexts, model_pairs.words),
            np.iinfo(np.int64).max,
        )
        customers = np.append(unpack(rows[None, None]["customers"]), 1)
        context_counts, word_counts = (
            unpack(rows[None, role]["totals"]) for role in _ROLES
        )
        samples = [
            (
                np.append(unpack(rows[sample, None]["tables"]), 1),
                unpack(rows[sample, "context"]["totals"]),
                _parent_probabilities(rows[sample, "word"], self.sampler, parent),
            )
            for sample, parent in enumerate(self.parents)
        ]
        base_scores = np.log10((word_counts + 1) / self.base_total)

        for packet_idx, docs in enumerate(packets["docs"]):
            [packet] = packets.drop_columns("docs").slice(packet_idx, 1).to_pylist()
            keys = grid.unpack_pairs(packet).keys_in(
                model_pairs.contexts, model_pairs.words
            )
            context_idx, word_idx = np.divmod(keys, len(model_pairs.words))
            bigram_idx = np.searchsorted(model_keys, keys)
            bigram_idx[model_keys[bigram_idx] != keys] = -1
            bigram_counts, context_totals = (
                customers[bigram_idx],
                context_counts[context_idx],
            )
            probs = [
                self.sampler.contexts.predict(
                    bigram_counts,
                    tables[bigram_idx],
                    context_totals,
                    total_tables[context_idx],
                    parent_probs[word_idx],
                )
                for tables, total_tables, parent_probs in samples
            ]
            doc_idx, occurrences = unpack(packet["owners"]), unpack(packet["uses"])
            per_pair = {
                "n_tokens": np.ones(len(keys)),
                "rows": model_pairs.words[word_idx] == grid.END,
                "n_unknown": word_counts[word_idx] == 0,
                "base_score": base_scores[word_idx],
                "score": np.log10(sum(probs) / len(probs)),
            }
            sums = {
                name: np.bincount(doc_idx, values.repeat(occurrences))
                for name, values in per_pair.items()
            }
            packed = {
                name: [pack(doc_sums.view(np.uint64) if name in _SCORES else doc_sums)]
                for name, doc_sums in sums.items()
            }
            yield pa.record_batch(
                {"task": [packet["task"]], "docs": pa.repeat(docs, 1), **packed}
            )


def _score_cells(
    packets: DataFrame, model: DataFrame, skewed_cells: DataFrame, scorer: _Scorer
) -> DataFrame:
    def add_salt_count(df: DataFrame) -> DataFrame:
        return df.join(skewed_cells, "cell", "left").fillna(1, ["shares"])

    # Salt by partition ID: a retried task may split blocks differently, but its documents must keep the same salt.
    salted_packets = add_salt_count(
        packets.withColumn("task", F.spark_partition_id())
    ).withColumn("share", F.expr("task % shares"))
    replicated_model = add_salt_count(
        model.drop("context_tables", "word_tables", "lone_context", "lone_word")
    )
    replicated_model = replicated_model.withColumn(
        "share", F.expr("explode(sequence(0, shares - 1))")
    )
    key_type = packets.schema["docs"].dataType.elementType.simpleString()
    schema = f"task long, docs array<{key_type}>, {', '.join(f'{name} binary' for name in _COUNTS + _SCORES)}"

    def score_cell(cell_packets: pa.Table, cell_model: pa.Table) -> pa.Table:
        return (
            pa.Table.from_batches(scorer.score(cell_packets, cell_model))
            if cell_packets
            else pa.table({})
        )

    return (
        salted_packets.groupBy("cell", "share")
        .cogroup(replicated_model.groupBy("cell", "share"))
        .applyInArrow(score_cell, schema)
    )


def _aggregate_by_document(partial_scores: DataFrame, train_tokens: int) -> DataFrame:
    """Sum cell scores per document, pre-aggregating by input partition to avoid one row per document and cell.

    A document's end token count equals its number of input rows, and its sums are divided equally among them.
    """
    metrics = _COUNTS + _SCORES
    key_type = partial_scores.schema["docs"].dataType.elementType

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_struct_array(batch["docs"].flatten())
            for name in metrics:
                values = np.concatenate(
                    [unpack(packed) for packed in batch[name].to_pylist()]
                )
                table = table.append_column(
                    name,
                    [values.view(float) if name in _SCORES else values.astype(float)],
                )
            summed = table.group_by(key_type.names, use_threads=False).aggregate(
                [(name, "sum") for name in metrics]
            )
            yield from summed.to_batches()

    schema = (
        f"{key_type.toDDL()}, {', '.join(f'{name}_sum double' for name in metrics)}"
    )
    per_partition = partial_scores.groupBy("task").applyInArrow(
        aggregate_batches, schema
    )
    sums = per_partition.groupBy(*key_type.names).agg(
        *(F.sum(f"{name}_sum").alias(name) for name in metrics)
    )
    return sums.withColumn(
        "row", F.expr("explode(sequence(1, bigint(rows)))")
    ).selectExpr(
        "doc_id",
        "bigint(n_tokens / rows) AS n_tokens",
        "bigint((n_tokens - n_unknown) / rows) AS n_known",
        f"{train_tokens}L AS train_tokens",
        "base_score / rows AS base_score",
        "score / rows AS score",
        "pow(10, -score / n_tokens) AS perplexity",
    )
