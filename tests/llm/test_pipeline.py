from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from formflow.llm.queries import read_documents
from formflow.storage.scratch import materialize
from tests.llm.corpus import (
    index_by_doc_id,
    document_table,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tests.support.compare import assert_same_rows


def test_each_stage_removes_its_injected_document(spark, sample_dir):
    # Use clean texts from the sample so that the rules learned from its labels apply.
    rows = {row["doc_id"]: row for row in read_table_rows(sample_dir)}
    labelled = [
        (row["doc_id"], rows[row["doc_id"]]["text"])
        for row in read_table_rows(sample_dir, "labels")
    ]
    original = generate_text(0, 400)
    benchmark_text = read_table_rows(sample_dir, "benchmark")[0]["text"]
    injected = {
        "clean": (-1, original),
        "quality_rules": (5001, generate_text(1, 200).replace(" ", "$$$ ")),
        "line_dedup": (5002, original),
        "near_duplicates": (5003, generate_text(0, 395, line_words=7)),
        "decontamination": (
            5004,
            f"{generate_text(2, 99)} {benchmark_text.title()} {generate_text(3, 99)}",
        ),
    }
    docs_df = make_documents_df(spark, [*labelled, *injected.values()])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, sample_dir))
        assert output_df.dtypes == docs_df.dtypes
        del injected[name]
        assert {
            doc_id for doc_id in index_by_doc_id(output_df) if doc_id not in rows
        } == {doc_id for doc_id, _ in injected.values()}
        docs_df = output_df


def test_pipeline_handles_edge_case_rows_and_preserves_extra_columns(spark, odd_dir):
    mixed_df = corpus_pipeline.run(spark, odd_dir)
    assert mixed_df.columns == read_documents(spark, odd_dir).columns
    rows = mixed_df.toArrow().to_pylist()
    assert Counter(row["doc_id"] for row in rows) == {
        1: 3,
        6: 1,
        8: 3,
        9: 3,
        2**63 - 1: 3,
    }
    assert all(
        row["doc"] == row["row"] == row["copies"] == row["a.b c"] == "mine"
        for row in rows
    )
    assert all(
        row["copy_no"] in (1, 2, 3) and row["n_chars"] == len(row["text"])
        for row in rows
    )


def test_each_stage_handles_unfiltered_edge_case_rows(spark, odd_dir):
    docs_df = read_documents(spark, odd_dir)
    outputs = {
        name: stage(spark, docs_df, odd_dir).select("doc_id")
        for name, stage in corpus_pipeline.STAGES[1:]
    }
    id_counts = Counter(row.doc_id for row in docs_df.select("doc_id").collect())
    for name, dropped_ids in {
        "line_dedup": [2, -(2**63)],
        "near_duplicates": [1, 2],
        "decontamination": [None, 9],
    }.items():
        assert_same_rows(
            outputs[name],
            [(doc_id,) for doc_id in (id_counts - Counter(dropped_ids)).elements()],
        )
    assert not {3, 4, 5} & {row.doc_id for row in outputs["source_mixing"].collect()}


def test_empty_corpus_produces_empty_mix(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []


def test_removes_near_duplicate_after_line_dedup_strips_shared_lines(spark, tmp_path):
    original = generate_text(0, 600, line_words=40)
    near_duplicate = "\n".join(
        line + " x" * (i % 2) for i, line in enumerate(original.split("\n"))
    )
    rows = [
        (1, original),
        (2, near_duplicate),
        (3, generate_text(1, 100)),
        (4, generate_text(1, 99)),
        (5, original),
    ]
    # Documents 6 and 7 only become near-duplicates after the passage that 7 shares with document 1 is removed.
    rows += [
        (6, generate_text(3, 100)),
        (7, f"{generate_text(3, 100, line_words=7)}\n{original}"),
    ]
    pq.write_table(document_table(rows), tmp_path / "documents.parquet")
    # Document 3 was dropped by an earlier stage, and document 5 differs from the stored document with the same ID.
    docs_df = make_documents_df(
        spark, [*rows[:2], rows[3], (5, generate_text(2, 100)), *rows[5:]]
    ).drop("n_chars")
    line_deduped_df = materialize(
        corpus_pipeline.remove_repeated_lines(spark, docs_df, str(tmp_path))
    )
    assert len(index_by_doc_id(line_deduped_df)[2]["text"]) < len(near_duplicate) / 2
    assert set(
        index_by_doc_id(
            corpus_pipeline.remove_near_duplicates(
                spark, line_deduped_df, str(tmp_path)
            )
        )
    ) == {1, 4, 5, 6}
