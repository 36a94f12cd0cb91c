import numpy as np
import pandas as pd
import pytest

from formflow.llm.decision_lists import (
    Condition,
    first_matching_rule,
    learn_decision_list,
)
from formflow.llm.documents import bounded_sample
from formflow.llm.quality_rules import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from formflow.llm.queries import quality_verdicts, read_documents, read_table
from tests.llm.brute_force import quality_counts
from tests.llm.corpus import (
    index_by_doc_id,
    make_documents_df,
    generate_text,
    read_table_rows,
)


def test_quality_statistics_match_brute_force(result_of, corpus_dir):
    results = index_by_doc_id(result_of(quality_verdicts, corpus_dir))
    for row in read_table_rows(corpus_dir):
        actual = results[row["doc_id"]]
        assert quality_counts(row["text"]).items() <= actual.items()
        assert actual["kept"] == (actual["rejected_by"] is None) and not (
            actual["kept"] and actual["base_failed"]
        )


def test_base_rules_at_boundary_values(spark):
    half_repeated = (
        f"{generate_text(0, 15)} {generate_text(1, 30)} {generate_text(0, 15)}"
    )
    texts = [
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
        half_repeated.replace(generate_text(1, 30), generate_text(1, 29)),
    ]
    assert sorted(
        row.doc_id
        for row in drop_low_quality(
            make_documents_df(spark, enumerate(texts)), []
        ).collect()
    ) == [1, 2]


def test_learned_rules_classify_held_out_documents(spark, sample_dir):
    docs_df = read_documents(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "labels")
    predictions_df = evaluate_quality(
        docs_df,
        learn_quality_rules(
            docs_df, labels_df.where("doc_id % 2 = 0"), max_examples=150
        ),
    )
    held_out_rows = (
        predictions_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
        .collect()
    )
    assert {row.quality for row in held_out_rows} == {0, 1}
    assert np.mean([row.kept == bool(row.quality) for row in held_out_rows]) >= 0.98


def test_recovers_conjunctions_and_prunes_noise(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (
        (features.a > 0.6) & (features.b <= 0.4) | (features.c > 0.9)
    ).to_numpy()
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.03)
    rules = learn_decision_list(features[:4000], noisy_labels[:4000])
    assert 2 <= len(rules) <= 4 and sum(map(len, rules[:2])) <= 5

    held_out_df = spark.createDataFrame(features.assign(truth=true_labels)[4000:])
    assert (
        held_out_df.where(
            first_matching_rule(rules).isNotNull() != held_out_df.truth
        ).count()
        <= 20
    )


@pytest.mark.parametrize("seed", range(5))
def test_learns_pure_rule_despite_large_mixed_label_region(seed):
    rng = np.random.default_rng(seed)
    features = pd.DataFrame(rng.random((12000, 4)), columns=list("abcd"))
    mixed_mask = (features.a > 0.6).to_numpy()
    pure_mask = ((features.a <= 0.5) & (features.c > 0.93)).to_numpy()
    labels = pure_mask | mixed_mask & (rng.random(len(features)) < 0.6)
    rejected = np.zeros(len(features), bool)
    for rule in learn_decision_list(features[:6000], labels[:6000], seed=seed):
        rejected |= np.all(
            [condition.holds(features[condition.feature]) for condition in rule], axis=0
        )

    held_out_mask = features.index >= 6000
    assert rejected[held_out_mask & pure_mask].mean() >= 0.9
    assert rejected[held_out_mask & ~pure_mask & ~mixed_mask].mean() <= 0.02


def test_breaks_ties_between_perfect_conditions_by_distance_from_negatives():
    features = pd.DataFrame(
        {"far": [0, 0, 0, 0, 0, 0, 1, 1, 90], "near": [1, 2, 3, 4, 5, 6, 20, 20, 20]}
    )
    assert learn_decision_list(features, np.arange(9) > 5) == [
        (Condition("far", True, 0.5),)
    ]


def test_reports_first_matching_rule(spark):
    rules = [
        (Condition("id", True, 0.5), Condition("id", False, 1.5)),
        (Condition("id", True, 0.5),),
    ]
    matches = spark.range(3).select(first_matching_rule(rules)).collect()
    assert [row[0] for row in matches] == [None, "id > 0.5 AND id <= 1.5", "id > 0.5"]


def test_learns_no_rules_from_single_class_or_constant_features():
    constant_features = pd.DataFrame({"a": np.ones(9)})
    assert learn_decision_list(constant_features, np.arange(9) < 6) == []
    assert learn_decision_list(constant_features.cumsum(), np.ones(9, bool)) == []


def test_bounded_sample_has_requested_size_and_is_deterministic(spark):
    df = spark.range(5000)
    sample = bounded_sample(df, 40, seed=1).collect()
    assert (
        len(sample) == 40
        and sample == bounded_sample(df.repartition(7), 40, seed=1).collect()
    )
