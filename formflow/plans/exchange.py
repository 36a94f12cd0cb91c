"""Exports for downstream systems: the staging table as TSV and a manifest of staged workbooks."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formflow.schemas import TABLE_SCHEMAS
from formflow.sources.staging import filter_sheets_by_name, with_file_metadata
from formflow.sources.tables import read_staging, read_tables
from formflow.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

EXPORT_COLUMNS = ("id", "file_id", "sheet_name", "time_created", "json_data")
MANIFEST_SCHEMA = "file_id BIGINT, file_name STRING, sheet_names ARRAY<STRING>"

_HEADER = "\t".join(EXPORT_COLUMNS)


@dataclass(frozen=True)
class ExportReport:
    folder: str
    exported: int
    left_out: int


def export_staging(staged: DataFrame, folder: str) -> ExportReport:
    """Write staged rows to a new folder as UTF-8 TSV files, each with a header.

    Values are not quoted or escaped, so rows containing a raw tab or line break are skipped. Nulls become empty
    fields. Lines are written as text because Spark's CSV writer cannot be prevented from quoting and trimming.
    """
    metrics = Observation()
    is_exportable = ~F.concat_ws("", "sheet_name", "json_data").rlike("[\t\r\n]")
    flagged = staged.withColumn("fits", is_exportable).observe(
        metrics,
        F.expr("count_if(fits) AS exported"),
        F.expr("count_if(NOT fits) AS left_out"),
    )
    line = F.concat_ws(
        "\t", *(F.expr(f"coalesce(string({column}), '')") for column in EXPORT_COLUMNS)
    )
    is_first_in_partition = F.monotonically_increasing_id() % (1 << 33) == 0
    lines = flagged.filter("fits").select(
        F.concat_ws("\n", F.when(is_first_in_partition, _HEADER), line)
    )
    lines.write.option("maxRecordsPerFile", 0).text(folder)
    report = ExportReport(folder, **metrics.get)
    log.info(
        "Exported %d staged rows to %s and left out %d",
        report.exported,
        folder,
        report.left_out,
    )
    return report


def read_staging_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read files written by ``export_staging`` using the staging schema. Empty fields become null."""
    lines = spark.read.text(folder).filter(~F.col("value").isin(_HEADER, ""))
    columns = [
        f"CAST(nullif(get(fields, {index}), '') AS {field.dataType.simpleString()}) AS {field.name}"
        for index, field in enumerate(
            StructType.fromDDL(TABLE_SCHEMAS["staged_sheets"])
        )
    ]
    return lines.select(F.split("value", "\t").alias("fields")).selectExpr(*columns)


def staging_export_reload(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the staging table and read it back, so the round trip can be checked for data loss."""
    folder = folder or new_scratch_path(spark, "staging-export")
    [staging] = read_staging(spark, data_dir)
    export_staging(staging.whole(), folder)
    return read_staging_export(spark, folder)


def build_manifest(staged: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per registered workbook, with its distinct ``sheet_names`` in tab order."""
    sheets = (
        filter_sheets_by_name(staged)
        .groupBy("file_id", "sheet_name")
        .agg(F.expr("min(staged_id) AS first_id"))
    )
    names = F.expr(
        "sort_array(collect_list(struct(first_id, sheet_name))).sheet_name AS sheet_names"
    )
    return with_file_metadata(sheets.groupBy("file_id").agg(names), registry).select(
        "file_id", "file_name", "sheet_names"
    )


def file_manifest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the manifest as JSON Lines, then read it back and return each workbook's sheet count and names."""
    folder = folder or new_scratch_path(spark, "manifest")
    build_manifest(
        *read_tables(spark, data_dir, "staged_sheets", "file_registry")
    ).write.json(folder)
    return spark.read.json(folder, MANIFEST_SCHEMA, mode="FAILFAST").selectExpr(
        "file_id",
        "file_name",
        "size(sheet_names) AS sheet_count",
        "array_join(sheet_names, '/') AS sheet_names",
    )
