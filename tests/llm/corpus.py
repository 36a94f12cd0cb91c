"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, line_words: int = 12) -> str:
    """Generate lines of random pseudo-words. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, n_words, line_words)
    )


def document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text[, lang[, source]]) tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in full_rows], SCHEMA
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(document_table(rows))


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def index_by_doc_id(result: DataFrame | pa.Table) -> dict[int, dict]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return {row["doc_id"]: row for row in table.to_pylist()}


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column; blank, unusual and very long texts; and duplicate texts, rows and IDs."""
    return [
        (1, generate_text(1, 80), "en", "web"),
        (1, generate_text(1, 80), "en", "web"),
        (2, generate_text(1, 80), "en", "books"),
        (3, None, "en", "web"),
        (4, "", None, None),
        (5, " \t\r\n\n \x0b", "de", "web"),
        (None, generate_text(2, 70), "de", None),
        (None, None, None, None),
        (6, generate_text(3, 60_000), "en", "books"),
        (7, "x" * 300_000, "en", "web"),
        (
            8,
            "Ünï cödé \U0001f600 İß K \x00 語   " + generate_text(4, 60),
            "fr",
            "Äther",
        ),
        (9, generate_text(5, 90), None, "web"),
        (9, generate_text(6, 90), "en", "web"),
        (-(2**63), "again\n" * 20_000, "en", "news"),
        (2**63 - 1, generate_text(7, 55).replace("\n", "\r\n"), "en", "news"),
    ]
