from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formflow.llm.mixing import fit_budget, fixed_weights, mix_sources, plan_mix
from formflow.llm.queries import source_mix
from tests.llm import brute_force
from tests.llm.corpus import (
    index_by_doc_id,
    make_documents_df,
    generate_text,
    read_table_rows,
    split_words,
)


def test_sampled_source_sizes_are_close_to_targets(result_of, corpus_dir):
    plan = index_by_doc_id(result_of(source_mix, corpus_dir))
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in read_table_rows(corpus_dir):
        entry = plan[row["doc_id"]]
        assert entry["size"] == len(split_words(row["text"]))
        assert entry["taken"] in [copies * entry["size"] for copies in range(4)]
        source_sizes[row["source"]] += entry["size"]
        sampled_sizes[row["source"]] += entry["taken"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], entry["size"])
    targets = brute_force.mix_targets(source_sizes)
    for entry in plan.values():
        assert (entry["source_size"], entry["target"]) == (
            source_sizes[entry["source"]],
            pytest.approx(targets[entry["source"]]),
        )
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= (
            0.5 if len(plan) > 100 else max_doc_sizes[source] / 2 + 0.5
        )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 5), min_size=1, max_size=6),
    st.floats(0, 0.999),
)
def test_knapsack_finds_subset_sum_closest_to_budget(histogram, fraction):
    subset_sums = {0}
    for size in Counter(histogram).elements():
        subset_sums |= {total + size for total in subset_sums}
    budget = int(fraction * max(subset_sums))
    sizes, counts = np.array(sorted(histogram.items())).T
    quotas = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert ((0 <= quotas) & (quotas <= counts)).all()
    assert sizes @ quotas == min(
        sorted(subset_sums), key=lambda total: abs(total - budget)
    )


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    sizes = np.arange(1, 20_001)
    counts = 10**10 // sizes**2 + 1
    budget = int(0.37 * (sizes @ counts))
    quotas = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert sizes @ quotas == budget
    assert [
        sampled.sum() / total.sum()
        for sampled, total in zip(np.split(quotas, 4), np.split(counts, 4))
    ] == pytest.approx([0.37] * 4, abs=0.01)


def test_sampling_of_equal_length_documents_depends_only_on_seed(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 10)) for doc_id in range(60)]
    )

    def sample_doc_ids(df, seed):
        plan_df = plan_mix(df, fixed_weights({"web": 1}), budget=200, seed=seed)
        return {row.doc_id for row in plan_df.filter("copies = 1").collect()}

    baseline_ids = sample_doc_ids(docs_df, 0)
    assert len(baseline_ids) == 20
    assert (
        sample_doc_ids(docs_df.repartition(5), 0)
        == baseline_ids
        != sample_doc_ids(docs_df, 1)
    )


def test_mix_upsamples_weighted_sources_and_drops_unweighted_sources(spark):
    rows = [
        (1, "a b", "en", None),
        (1, "a b", "en", None),
        (2, "c d e f", "en", "web"),
        (3, "g " * 12, "en", "spam"),
    ]
    mixed_df = mix_sources(
        make_documents_df(spark, rows), fixed_weights({None: 5, "web": 1})
    )
    assert sorted(mixed_df.select("doc_id", "copy_no").collect()) == [
        *((1, copy_no) for copy_no in range(1, 7)),
        (2, 1),
        (2, 2),
    ]
