import random

import pytest

from formflow.llm.line_dedup import dedupe_lines, drop_repeated_lines
from formflow.llm.queries import deduplicated_lines
from tests.llm.brute_force import remove_repeated_lines
from tests.llm.corpus import (
    index_by_doc_id,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tests.support.compare import assert_same_rows


def test_query_matches_brute_force_on_sample(result_of, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(sample_dir)}
    deduped = {
        doc_id: row["text"]
        for doc_id, row in index_by_doc_id(
            result_of(deduplicated_lines, sample_dir)
        ).items()
    }
    assert deduped == remove_repeated_lines(texts) != texts


@pytest.mark.parametrize("min_documents", [5, 1_000])
@pytest.mark.parametrize("min_lines, min_chars", [(1, 99), (3, 99), (5, 99), (4, 9)])
def test_winnowing_finds_all_duplicate_runs_of_frequent_lines(
    spark, min_lines, min_chars, min_documents
):
    rng = random.Random(min_lines)
    lines = ["a", " a\r", "b", "c", "d", "e", "four", "a long line", "", " "]
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=rng.randint(0, 25)))
        for doc_id in range(120)
    }
    options = {
        "min_lines": min_lines,
        "min_chars": min_chars,
        "min_documents": min_documents,
    }
    deduped_df = dedupe_lines(make_documents_df(spark, texts.items()), **options)
    assert dict(deduped_df.select("doc_id", "text").collect()) == remove_repeated_lines(
        texts, **options
    )


@pytest.mark.parametrize("footer", ["Back to top", "Back to top\nHome"])
def test_deduplicates_short_footer_but_keeps_very_short_lines(spark, footer):
    bodies = {
        doc_id: f"{generate_text(doc_id, 12)}\nUn.\n{generate_text(100 + doc_id, 12)}"
        for doc_id in range(5)
    }
    texts = {doc_id: f"{body}\n{footer}" for doc_id, body in bodies.items()}
    deduped_df = dedupe_lines(make_documents_df(spark, texts.items()))
    assert dict(deduped_df.select("doc_id", "text").collect()) == bodies | {0: texts[0]}


def test_document_frequency_ignores_duplicate_rows_and_repeats_within_a_document(spark):
    rows = [
        (doc_id, f"Back to top\n{generate_text(doc_id, 12)}\nBack to top")
        for doc_id in range(4)
    ] * 2
    assert_same_rows(
        dedupe_lines(make_documents_df(spark, rows)).select("doc_id", "text"), rows
    )


def test_collapses_document_of_identical_lines_to_one_line(spark):
    [row] = dedupe_lines(make_documents_df(spark, [(1, "again\n" * 50_000)])).collect()
    assert (row.text, row.runs, row.n_removed) == ("again\n", [(1, 50_000)], 49_999)


def test_drops_emptied_documents_and_updates_length_column(spark):
    passage = generate_text(0, 60, line_words=60)
    rows = [
        (1, passage),
        (1, passage),
        (2, f"own\n{passage}\nend"),
        (3, f"{passage}\n"),
        (None, passage),
        (4, None),
    ]
    deduped_df = drop_repeated_lines(
        make_documents_df(spark, [*rows, (5, "")]), length_column="n_chars"
    )
    assert_same_rows(
        deduped_df,
        make_documents_df(spark, [*rows[:2], (2, "own\nend"), (4, None), (5, "")]),
    )
