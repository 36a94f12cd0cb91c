"""Mix sources to target weights by sampling whole documents to fit each source's word budget.

Each source is repeated in full as many times as its target allows. The remainder is a subset-sum problem
over the histogram of document lengths. Solving it yields a quota per length, which is filled by seeded
random sampling. The solver only holds one source's histogram at a time, and a source of n words has fewer
than sqrt(2n) + 1 distinct lengths.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formflow.llm.documents import document_key, replicate_documents, workspace
from formflow.llm.words import NON_SPACE
from formflow.operators.ordering import with_row_number
from formflow.storage.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Words reserved for the knapsack solver to hit the exact total. Raised to twice the longest document if that is larger.
_KNAPSACK_WORDS = 1 << 16


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. ``None`` matches the null source, and unlisted sources get weight 0."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights cannot be negative.")
    cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cycling_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        ((F.col("position") - 1) % len(cycle)).cast("int"),
    )
    return (
        lambda sources: with_row_number(sources, ["source"])
        .withColumn("weight", weight)
        .drop("position")
    )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    budget: int | None = None,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns one row per input row, with ``doc``, ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``copies`` and ``taken``.

    Sizes count whitespace-delimited words. ``budget`` defaults to the corpus size and is split across sources by
    weight. Each target is capped at ``max_copies`` times the source size, and the excess is redistributed. A source
    contributes exactly its rounded target, or the nearest total the knapsack solver can reach (the smaller on a tie).

    Null is treated as a separate source. Texts with no words are never selected. Duplicate rows count as separate
    documents.
    """
    with workspace(docs.sparkSession) as scratch:
        size = F.coalesce(F.regexp_count("text", F.lit(NON_SPACE)), F.lit(0)).cast(
            "long"
        )
        # Wrapping the join key in a struct makes it null-safe, so the null source needs no special handling.
        source_key = F.struct("source").alias("origin")
        doc_sizes = scratch.store(
            docs.select(document_key("source"), source_key, size.alias("size"))
        )
        hashed = doc_sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc"))
        ranked = with_row_number(
            hashed, ["origin", "size", "draw"], store=scratch.store
        )
        histogram = scratch.store(
            ranked.groupBy("origin", "size").agg(
                F.count("*").alias("documents"), F.min("position").alias("first")
            )
        )
        source_sizes = histogram.groupBy("origin.source").agg(
            F.expr("sum(size * documents) AS source_size")
        )
        targets = _allocate_targets(
            scratch.store(weight_fn(source_sizes)), budget, max_copies
        )
        quotas = histogram.join(
            targets.select(source_key, "source_size", "target"), "origin"
        ).withColumns({"passes": F.lit(0).cast("long"), "quota": F.lit(0).cast("long")})
        quotas = scratch.store(
            quotas.groupBy("origin").applyInArrow(
                lambda rows: _fit_source_quotas(rows, seed), quotas.schema
            )
        )
        plan = ranked.join(quotas, ["origin", "size"]).selectExpr(
            "doc",
            "doc.doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            "if(size = 0, 0, passes + int(position - first < quota)) AS copies",
        )
        return materialize(plan.withColumn("taken", F.expr("copies * size")))


def mix_sources(docs: DataFrame, weight_fn: WeightFunction, **options) -> DataFrame:
    """Build the corpus planned by ``plan_mix``, with one row per copy and a 1-based ``copy_no``.

    Any existing ``copy_no`` column is overwritten.
    """
    copies = replicate_documents(docs, plan_mix(docs, weight_fn, **options), "source")
    return copies.select(
        F.col("row").withField("copy_no", F.col("copy_no")).alias("row")
    ).select("row.*")


def _allocate_targets(
    sources: DataFrame, budget: int | None, max_copies: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit of weight until no more sources hit their cap."""
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    scale = 0.0
    while True:
        is_capped = cap < weight * scale
        allocated, free_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_scale = (budget - (allocated or 0)) / free_weight if free_weight else scale
        if next_scale <= scale:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * scale)
            )
        scale = next_scale


def _fit_source_quotas(histogram: pa.Table, seed: int) -> pa.Table:
    """Compute the number of full ``passes`` over one source and the ``quota`` of extra documents per length."""
    histogram = histogram.sort_by("size")
    source_size = histogram["source_size"][0].as_py()
    passes, remainder = divmod(
        round(histogram["target"][0].as_py()), max(source_size, 1)
    )
    rng = np.random.default_rng([seed, source_size])
    quotas = fit_budget(
        histogram["size"].to_numpy(), histogram["documents"].to_numpy(), remainder, rng
    )
    return pa.table(
        [*histogram.columns[:-2], np.full(len(quotas), passes), quotas],
        schema=histogram.schema,
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each size to select, up to ``counts``, so that their sizes sum to ``budget``.

    The bulk of the budget is allocated proportionally across lengths to preserve the length distribution. The
    knapsack solver fills the remainder.
    """
    counts = np.where(sizes > 0, counts, 0)
    bulk_budget = max(budget - max(_KNAPSACK_WORDS, 2 * int(sizes.max())), 0)
    fractions, integer_parts = np.modf(counts * (bulk_budget / max(sizes @ counts, 1)))
    quotas = integer_parts.astype(np.int64)
    # Randomized rounding avoids a bias against lengths that have only one document.
    fractional_idx = np.flatnonzero(fractions)
    round_up_order = fractional_idx[
        np.argsort(rng.random(len(fractional_idx)) / fractions[fractional_idx])
    ]
    quotas[
        round_up_order[np.cumsum(sizes[round_up_order]) <= bulk_budget - sizes @ quotas]
    ] += 1
    return quotas + _bounded_knapsack(
        sizes, counts - quotas, budget - int(sizes @ quotas), rng
    )


def _bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve bounded subset-sum by dynamic programming, splitting each count into bundles of 1, 2, 4, ... documents."""
    limit = budget + min(budget, int(sizes.max()))
    bundles = []
    for size_idx, remaining in enumerate(
        np.minimum(counts, limit // np.maximum(sizes, 1)).tolist()
    ):
        step = 1
        while remaining:
            bundles.append((size_idx, min(step, remaining)))
            remaining = remaining - min(step, remaining)
            step = 2 * step
    rng.shuffle(bundles)

    reachable = np.arange(limit + 1) == 0
    last_bundle = np.zeros(limit + 1, np.int32)
    for bundle_idx, (size_idx, count) in enumerate(bundles):
        if reachable[budget]:
            break
        n_words = sizes[size_idx] * count
        new_totals = (
            np.flatnonzero(reachable[:-n_words] & ~reachable[n_words:]) + n_words
        )
        reachable[new_totals], last_bundle[new_totals] = True, bundle_idx

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected_counts = np.zeros_like(counts)
    while total:
        size_idx, count = bundles[last_bundle[total]]
        selected_counts[size_idx] += count
        total -= sizes[size_idx] * count
    return selected_counts
