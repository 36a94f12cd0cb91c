"""Load staged meter reading CSV files, whose headers vary in case, whitespace and spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.numbers import finite_or_null, text_as_number
from formflow.operators.joins import semi_join_batch
from formflow.sources.staging import parse_csv_payloads
from formflow.sources.tables import repartition_small_scan
from formflow.storage.scratch import ScratchDirectory
from formflow.storage.warehouse import Commit, Warehouse, append

READING_COLUMNS = ("zaehlpunkt", "monat", "menge")
ACCEPTED_TABLE = "meter_readings"
QUARANTINE_TABLE = "meter_reading_quarantine"


def parse_readings(staged: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per record, flagged ``accepted`` if it has a meter ID, a month and a finite quantity.

    Headers are matched after trimming, lowercasing and replacing 'ä' with 'ae'. If several match, the first
    in sort order is used. Records of files too large for a single staging row are read from ``items``.
    """
    large_payload_ids = staged.filter(
        "sheet_name IS NULL AND json_data IS NULL"
    ).selectExpr("id AS staged_id")
    record_expr = "from_json(json_value, 'map<string,string>')"
    records = (
        parse_csv_payloads(staged)
        .selectExpr("staged_id", "file_id", "posexplode(records) AS (place, record)")
        .union(
            semi_join_batch(items, large_payload_ids, ["staged_id"]).selectExpr(
                "staged_id", "file_id", "row_no - 1", record_expr
            )
        )
        .selectExpr("*", "sort_array(map_keys(record)) AS headings")
        .selectExpr(
            "*",
            "transform(headings, heading -> replace(lower(trim(heading)), 'ä', 'ae')) AS names",
        )
    )
    field_exprs = [
        f"try_element_at(record, get(headings, int(array_position(names, '{name}')) - 1)) AS {name}"
        for name in READING_COLUMNS
    ]
    readings = records.selectExpr(
        "staged_id", "file_id", "place + 1L AS record_no", *field_exprs
    )
    is_valid = F.expr("zaehlpunkt IS NOT NULL AND monat IS NOT NULL") & F.isnotnull(
        finite_or_null("menge")
    )
    return readings.withColumn("menge", text_as_number("menge")).withColumn(
        "accepted", is_valid
    )


def load_meter_readings(warehouse: Warehouse) -> Commit:
    """Load unprocessed payloads, appending valid records to the readings table and quarantining the rest."""
    processed = warehouse.read(ACCEPTED_TABLE).union(warehouse.read(QUARANTINE_TABLE))
    # Each loaded payload has exactly one first record, so these IDs are already unique.
    processed_ids = processed.filter("record_no = 1").selectExpr("staged_id AS id")
    staged = repartition_small_scan(warehouse.read("staged_sheets"), "id").join(
        processed_ids, "id", "left_anti"
    )
    with ScratchDirectory(warehouse.spark) as scratch:
        readings = scratch.store(parse_readings(staged, warehouse.read("staged_items")))
        return warehouse.commit(
            append(ACCEPTED_TABLE, readings.filter("accepted")),
            append(QUARANTINE_TABLE, readings.filter("NOT accepted")),
        )


def staged_csv_to_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the staged meter readings and return the accepted and quarantined records that were written."""
    commit = load_meter_readings(
        Warehouse.starting_from(spark, data_dir, ["staged_sheets"], warehouse_dir)
    )
    accepted = commit.rows(ACCEPTED_TABLE).selectExpr("*", "true AS accepted")
    return accepted.union(commit.rows(QUARANTINE_TABLE).selectExpr("*", "false"))
