"""Test how all queries handle nulls, duplicate rows, column name collisions and empty tables."""

from collections import Counter

import pytest

from formflow.llm import queries
from formflow.llm.importance import resample
from formflow.llm.secret_scan import redact_secrets
from tests.llm.corpus import edge_case_rows
from tests.support.compare import assert_same_rows

# Expected result of each query for document 3, whose text is null.
NULL_RESULTS = {
    queries.source_mix: {"size": 0, "taken": 0, "copies": 0},
    queries.document_languages: {"lang_pred": "und", "score": 0.0},
    queries.quality_sample: {"log_weight": 0.0},
    queries.near_duplicate_classes: {"class_id": 3, "n_links": 0},
    queries.document_licences: {"n_licences": 0, "licences": "", "matches": ""},
    queries.quality_verdicts: {"n_words": 0, "base_failed": True, "kept": False},
    queries.language_model_scores: {"n_tokens": 1, "n_known": 1},
    queries.deduplicated_lines: {"text": None, "n_removed": 0},
    queries.document_secrets: {"n_assign": 0, "spans": ""},
    queries.benchmark_overlap: {"n_words": 0, "n_items": 0, "contaminated": False},
    queries.toxicity_scores: {"worst_start": 0, "worst_end": 0},
}


@pytest.mark.parametrize("query", NULL_RESULTS, ids=lambda query: query.__name__)
def test_returns_one_result_per_row_and_handles_empty_table(
    result_of, odd_dir, empty_dir, query
):
    result = result_of(query, odd_dir)
    rows = result.to_pylist()
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row[0] for row in edge_case_rows()
    )
    [null_text_row] = [row for row in rows if row["doc_id"] == 3]
    assert {name: null_text_row[name] for name in NULL_RESULTS[query]} == NULL_RESULTS[
        query
    ]
    if query not in (queries.source_mix, queries.quality_sample):
        original, duplicate = (row for row in rows if row["doc_id"] == 1)
        assert original == duplicate

    empty_result = result_of(query, empty_dir)
    assert (empty_result.schema.names, empty_result.schema.types) == (
        result.schema.names,
        result.schema.types,
    )
    assert empty_result.num_rows == 0


def test_unmodified_documents_keep_all_columns(spark, odd_dir):
    docs_df = queries.read_documents(spark, odd_dir)
    assert_same_rows(redact_secrets(docs_df), docs_df)
    assert_same_rows(resample(docs_df, docs_df, k=99), docs_df)
