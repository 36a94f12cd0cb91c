from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import document_table, edge_case_rows, generate_text

LABELS = pa.table(
    {
        "doc_id": [1, 1, 2, 8, 9, None, 404],
        "quality": pa.array([1, 1, 1, None, 1, 0, 0], pa.int32()),
        "toxic": pa.array([0, 0, 1, 1, None, 1, 0], pa.int32()),
    }
)
BENCHMARK = pa.table(
    {
        "item_id": [10, 9, 9, None, 11, 12],
        "text": [
            generate_text(5, 14),
            generate_text(5, 3).upper(),
            "CöDÉ",
            generate_text(2, 10),
            None,
            "?!",
        ],
    }
)


def _write_corpus_tables(
    folder,
    documents: pa.Table,
    labels: pa.Table = LABELS,
    benchmark: pa.Table = BENCHMARK,
) -> str:
    for name, table in {
        "documents": documents,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write the edge-case corpus with extra columns whose names collide with the operators' internal columns."""
    table = document_table(edge_case_rows())
    for name in (
        "doc",
        "row",
        "size",
        "runs",
        "copies",
        "score",
        "kept",
        "counts",
        "learned",
        "copy_no",
        "a.b c",
    ):
        table = table.append_column(name, pa.repeat("mine", len(table)))
    table = table.append_column(
        "tags", pa.array([[("k", 1)]] * len(table), pa.map_(pa.string(), pa.int64()))
    )
    return _write_corpus_tables(tmp_path_factory.mktemp("odd"), table)


@pytest.fixture(scope="session")
def odd_texts_dir(tmp_path_factory) -> str:
    """Write the edge-case corpus with unique document IDs."""
    rows = [(doc_id, *row[1:]) for doc_id, row in enumerate(edge_case_rows())]
    return _write_corpus_tables(
        tmp_path_factory.mktemp("odd_texts"), document_table(rows)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return _write_corpus_tables(
        tmp_path_factory.mktemp("empty"), document_table([]), LABELS[:0], BENCHMARK[:0]
    )


@pytest.fixture(params=["sample_dir", "odd_texts_dir"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample corpus and the edge-case corpus with unique IDs."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def result_of(
    spark, sample_dir, odd_dir, odd_texts_dir, empty_dir
) -> Callable[[Callable, str], pa.Table]:
    """Provide cached query results by folder. All four folders run concurrently, since each run barely uses one core."""
    folders = [sample_dir, odd_dir, odd_texts_dir, empty_dir]

    @cache
    def run_on_all_folders(query):
        with ThreadPoolExecutor(len(folders)) as pool:
            return {
                path: pool.submit(
                    lambda data_dir: query(spark.newSession(), data_dir).toArrow(), path
                )
                for path in folders
            }

    return lambda query, folder: run_on_all_folders(query)[folder].result()
