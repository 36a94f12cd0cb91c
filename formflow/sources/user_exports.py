"""Read the portal's user exports: semicolon-delimited files whose schema varies between exports."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.delimited import field_at, unique_names
from formflow.functions.numbers import text_as_integer
from formflow.sources.csv_files import explode_fields, parse_files, parse_folder
from formflow.sources.tables import read_table

SEPARATOR = ";"
# More distinct column names than this are treated as an error unless the caller raises the limit.
MAX_COLUMNS = 1000

DataType = Literal["bigint", "double", "boolean", "string"]
DATA_TYPES = get_args(DataType)


class CsvColumn(NamedTuple):
    """A column to read: its output name, its exact header in the source files, and its data type."""

    name: str
    heading: str
    data_type: DataType = "string"


FIRST_NAME = CsvColumn("first_name", "First name")
# The portal writes a space before "Identifier".
USER_COLUMNS = (
    CsvColumn("username", "Username"),
    CsvColumn("identifier", " Identifier", "bigint"),
    FIRST_NAME,
    CsvColumn("last_name", "Last name"),
)

_TYPE_PATTERNS = {
    "double": r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
    "boolean": r"(?i)\A(?:true|false)\z",
}


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type`` without trimming it, returning null if its format does not match."""
    if data_type == "string":
        return text
    if data_type == "bigint":
        return text_as_integer(text)
    return F.when(text.rlike(_TYPE_PATTERNS[data_type]), text.try_cast(data_type))


def to_typed_records(
    parsed_df: DataFrame, columns: Sequence[CsvColumn] = USER_COLUMNS
) -> DataFrame:
    """Return one row per parsed record with ``file_path``, ``record_no`` and the declared columns, matched by header.

    Columns missing from a file are null. Duplicate and empty headers are disambiguated by ``unique_names``.
    """
    positions = [F.array_position("header", column.heading) - 1 for column in columns]
    records_df = (
        _with_unique_headers(parsed_df)
        .withColumn("places", F.array(*positions).cast("array<int>"))
        .selectExpr(
            "file_path",
            "records_before",
            "places",
            "posexplode(records) AS (line, record)",
        )
    )
    typed_columns = [
        cast_field(field_at("record", F.get("places", index)), column.data_type).alias(
            column.name
        )
        for index, column in enumerate(columns)
    ]
    return records_df.select(
        "file_path", F.expr("records_before + line + 1 AS record_no"), *typed_columns
    )


def read_user_exports(
    spark: SparkSession, folder: str, columns: Sequence[CsvColumn] = USER_COLUMNS
) -> DataFrame:
    """Read every export under ``folder`` as typed records."""
    return to_typed_records(parse_folder(spark, folder, SEPARATOR), columns)


def narrowest_type() -> Column:
    """Build an aggregate that infers the narrowest type for ``field_value``, or 'empty' if it has no non-null values."""
    value = F.col("field_value")
    non_null_count = F.count(value)
    inferred_type = F.when(non_null_count == 0, "empty")
    for data_type in ("bigint", "double", "boolean"):
        inferred_type = inferred_type.when(
            F.count(cast_field(value, data_type)) == non_null_count, data_type
        )
    return inferred_type.otherwise("string").alias("inferred_type")


def infer_column_types(files: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Return the inferred type, record count and null count for each column of each file."""
    return (
        explode_fields(parse_files(files, separator))
        .groupBy("file_path", "column_no", "column_name")
        .agg(
            narrowest_type(),
            F.expr("count(record_no) AS record_count"),
            F.expr("count(record_no) - count(field_value) AS null_count"),
        )
    )


def infer_columns(
    parsed_df: DataFrame,
    max_columns: int = MAX_COLUMNS,
    if_empty: DataType | None = "string",
) -> list[CsvColumn]:
    """Infer columns for ``to_typed_records`` when none are declared: every header, with a type valid in all files."""
    grouped_fields = explode_fields(_with_unique_headers(parsed_df)).groupBy(
        "column_name"
    )
    column_types_df = grouped_fields.agg(
        narrowest_type(), F.expr("min(column_no) AS place")
    ).orderBy("place", "column_name")
    column_types = column_types_df.take(max_columns + 1)
    if len(column_types) > max_columns:
        raise ValueError(
            f"More than {max_columns} headings. Raise max_columns if no file lacks its header line."
        )
    return [
        CsvColumn(name, name, if_empty if data_type == "empty" else data_type)
        for name, data_type, _ in column_types
    ]


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a nullable type for every column of every user export."""
    return infer_column_types(read_table(spark, data_dir, "user_exports"))


def _with_unique_headers(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumn("header", unique_names("header"))
