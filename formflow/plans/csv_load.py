"""Load a folder of CSV files into a typed table, with schema inference and optional filtering, sorting and renaming."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.operators.ordering import with_row_number
from formflow.sources.csv_files import parse_folder
from formflow.sources.user_exports import (
    DATA_TYPES,
    MAX_COLUMNS,
    SEPARATOR,
    CsvColumn,
    infer_columns,
    to_typed_records,
)
from formflow.storage.scratch import ScratchDirectory
from formflow.storage.targets import LoadReport, Target

# Each row's source file and record number, plus its position if the load was sorted.
LINEAGE_COLUMNS = ("file_path", "record_no", "sort_position")


@dataclass(frozen=True)
class CsvLoad:
    """Options for a CSV load. Columns are referenced by their exact header names.

    A record is kept if its untrimmed ``filter_column`` text matches ``contains``, which is a literal substring or,
    with ``is_pattern``, a regular expression. Nulls never match. Renaming a column to an existing name replaces
    that column. The load fails if the files have more than ``max_columns`` distinct header names.
    """

    filter_column: str | None = None
    contains: str = ""
    is_pattern: bool = False
    sort_by: str | None = None
    renames: Mapping[str, str] = field(default_factory=dict)
    separator: str = SEPARATOR
    max_columns: int = MAX_COLUMNS


def load_csv(
    spark: SparkSession, folder: str, target: Target, config: CsvLoad = CsvLoad()
) -> LoadReport:
    """Append matching records from ``folder``, inferring each column's narrowest type across all files.

    Malformed files are skipped and missing columns are null. Sorting puts nulls last and breaks ties by path and
    record number. Column names are case-insensitive, so headers that differ only in case get a numeric suffix;
    each column's exact name is preserved in its ``heading`` metadata.

    An existing table keeps its schema. Incompatible files fail the load before anything is written.
    """
    with ScratchDirectory(spark) as scratch:
        files = scratch.store(
            parse_folder(spark, folder, config.separator, scratch), wide=True
        )
        inferred = infer_columns(files, config.max_columns, if_empty=None)
        columns = _rename_columns(inferred, config.renames)
        if target.exists(spark):
            columns = _align_to_table_schema(
                columns, _get_data_column_types(target.read(spark))
            )
        sort_type = {column.heading: column.data_type for column in inferred}.get(
            config.sort_by
        ) or "string"
        # Use positional column names until the final select, since headers can contain arbitrary text.
        positional_columns = [
            CsvColumn(f"column{i}", col.heading, col.data_type or "string")
            for i, col in enumerate(columns)
        ]
        helper_columns = [
            CsvColumn("tested", config.filter_column or ""),
            CsvColumn("sort_key", config.sort_by or "", sort_type),
        ]

        records = to_typed_records(files, [*positional_columns, *helper_columns])
        if config.filter_column is not None:
            filter_col = F.col("tested")
            records = records.filter(
                filter_col.rlike(config.contains)
                if config.is_pattern
                else filter_col.contains(config.contains)
            )
        if config.sort_by is None:
            records = records.withColumn("sort_position", F.expr("bigint(NULL)"))
        else:
            order_by = ["sort_key", "file_path", "record_no"]
            numbered = with_row_number(
                scratch.store(records), order_by, "sort_position", scratch.store
            )
            records = numbered.orderBy("sort_position")

        names = _deduplicate_names_ignoring_case(column.name for column in columns)
        output_columns = [
            F.col(source.name).alias(name, metadata={"heading": column.name})
            for source, name, column in zip(positional_columns, names, columns)
        ]
        return target.append(records.select(*LINEAGE_COLUMNS, *output_columns))


def unpivot_typed_fields(df: DataFrame) -> DataFrame:
    """Unpivot a table written by ``load_csv`` to one row per record and column, with one value column per type."""

    def build_field_struct(name: str, data_type: str, value: Column | None) -> Column:
        typed_values = [
            F.lit(value if dtype == data_type else None)
            .cast(dtype)
            .alias(f"{dtype}_value")
            for dtype in DATA_TYPES
        ]
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("column_type"),
            *typed_values,
        )

    column_types = _get_data_column_types(df)
    aliases = [f"column{i}" for i in range(len(column_types))]
    fields = [
        build_field_struct(*column, F.col(alias))
        for column, alias in zip(column_types.items(), aliases)
    ]
    # The placeholder struct sets the array's element type even if the files had no columns.
    entries = F.slice(
        F.array(*fields, build_field_struct("", "string", None)), 1, len(fields)
    )
    return df.toDF(*LINEAGE_COLUMNS, *aliases).select(
        *LINEAGE_COLUMNS, F.inline(entries)
    )


def _get_data_column_types(df: DataFrame) -> dict[str, str]:
    """Map the exact name of each non-lineage column to its data type."""
    fields = df.schema.fields[len(LINEAGE_COLUMNS) :]
    return {
        column.metadata.get("heading", column.name): column.dataType.simpleString()
        for column in fields
    }


def _align_to_table_schema(
    columns: Sequence[CsvColumn], table_types: Mapping[str, str]
) -> list[CsvColumn]:
    """Validate types and map table columns to CSV headers. Missing columns map to "", which matches no header."""
    for name, _, data_type in columns:
        compatible_types = {
            None: DATA_TYPES,
            "bigint": ("bigint", "double", "string"),
        }.get(data_type, (data_type, "string"))
        if table_types.get(name) not in compatible_types:
            raise ValueError(
                f"The table has no column {name!r} that can hold {data_type or 'empty'} values."
            )
    headers = {column.name: column.heading for column in columns}
    return [
        CsvColumn(name, headers.get(name, ""), data_type)
        for name, data_type in table_types.items()
    ]


def _rename_columns(
    columns: Sequence[CsvColumn], renames: Mapping[str, str]
) -> list[CsvColumn]:
    new_names = {
        renames[column.heading] for column in columns if column.heading in renames
    }
    retained_columns = [
        column
        for column in columns
        if column.heading in renames or column.heading not in new_names
    ]
    return [
        column._replace(name=renames.get(column.heading, column.heading))
        for column in retained_columns
    ]


def _deduplicate_names_ignoring_case(names: Iterable[str]) -> list[str]:
    seen, unique_names = set(LINEAGE_COLUMNS), []
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_names.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(unique_names[-1].lower())
    return unique_names
