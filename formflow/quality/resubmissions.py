"""Detect related uploads: duplicates, corrections, resubmission families and operator codes of the same company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.files import operator_code
from formflow.functions.payloads import parse_comparable_cells, is_sound
from formflow.operators.components import connected_components, build_edges_from_links
from formflow.operators.forms import COMPANY_CELL, MONTHLY_SHEETS, REGISTRATION_CELL
from formflow.operators.joins import broadcast_if_small, skew_safe_join
from formflow.operators.ordering import with_previous_row
from formflow.schemas import SUCCESS
from formflow.sources.large_payloads import Staging
from formflow.sources.staging import (
    filter_sheets_by_name,
    with_cell_texts,
    with_file_metadata,
)
from formflow.sources.tables import read_staging, read_table
from formflow.storage.scratch import materialize

_PAIR_KEY = ["file_id", "sheet_name", "previous_file_id"]


def compute_content_fingerprints(sheets: DataFrame) -> DataFrame:
    """Compute a 128-bit ``fingerprint`` of each file's set of cells, skipping files with a malformed sheet.

    The fingerprint is the XOR of the cell hashes, so it is independent of sheet and key order. Each sheet is
    aggregated in the task that parses it. Cell hashes are shuffled for deduplication only when a sheet spans
    multiple rows, because it is large or was staged twice.
    """
    sheet_key = ["file_id", "sheet_name"]
    multi_row_sheets = (
        sheets.groupBy(*sheet_key)
        .agg(F.expr("count(*) > 1 AS restaged"))
        .filter("restaged")
    )
    cell_hashes_sql = """transform(map_entries(cells), cell ->
        struct(xxhash64(1, sheet_name, cell) AS high, xxhash64(2, sheet_name, cell) AS low))"""
    sheet_hash_sql = """aggregate(hashes, struct(0L AS high, 0L AS low),
        (total, cell) -> struct(total.high ^ cell.high AS high, total.low ^ cell.low AS low))"""
    # Exploding the one-element array ensures that each payload is parsed only once.
    return (
        skew_safe_join(sheets, multi_row_sheets, sheet_key, "left")
        .withColumn("cells", parse_comparable_cells("json_data"))
        .selectExpr(
            "file_id", "restaged", f"explode(array({cell_hashes_sql})) AS hashes"
        )
        .selectExpr(
            "file_id",
            "hashes IS NULL AS damaged",
            f"if(restaged, hashes, array({sheet_hash_sql})) AS pieces",
        )
        .selectExpr("file_id", "damaged", "inline_outer(pieces)")
        .fillna(0)
        .distinct()
        .groupBy("file_id")
        .agg(
            F.expr("array(bit_xor(high), bit_xor(low)) AS fingerprint"),
            F.expr("bool_or(damaged) AS damaged"),
        )
        .filter("NOT damaged")
        .drop("damaged")
    )


def find_duplicate_workbooks(staged: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the registered files whose cells duplicate an earlier file's, each with the id of the earliest match."""
    files = with_file_metadata(
        compute_content_fingerprints(filter_sheets_by_name(staged)), registry
    )
    files = materialize(files.select("file_id", "fingerprint", "hash"))
    groups = files.groupBy("fingerprint").agg(
        F.expr("min(file_id) AS original_id"),
        F.expr("min_by(hash, file_id) AS original_hash"),
        F.expr("count(*) AS group_size"),
    )
    duplicates = skew_safe_join(
        files, groups.filter("group_size > 1"), "fingerprint"
    ).filter("file_id <> original_id")
    return duplicates.selectExpr(
        "file_id", "original_id", "group_size", "hash = original_hash AS same_hash"
    )


def resaved_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate workbooks by cell content, including resaved ones that the byte hash misses."""
    staging, registry = read_staging(spark, data_dir, "file_registry")
    return find_duplicate_workbooks(staging.item_by_item(), registry)


def find_changed_cells(staging: Staging, registry: DataFrame) -> DataFrame:
    """Return a cell-level diff of each sheet against the same sheet in the previous file of the same name.

    Sheets are paired using only their ids. Both payloads are then joined into one row, so individual cells
    are shuffled only if either sheet is large.
    """
    sheets = filter_sheets_by_name(staging.rows)
    valid_sheets = filter_sheets_by_name(staging.cut_to(F.lit(False))).filter(
        is_sound("json_data")
    )
    latest_sheets = valid_sheets.groupBy("file_id", "sheet_name").agg(
        F.expr("max(staged_id) AS id")
    )
    sheets_with_file_name = latest_sheets.join(
        registry.selectExpr("id AS file_id", "file_name"), "file_id"
    )
    pairs = with_previous_row(
        sheets_with_file_name, ["file_name", "sheet_name"], ["file_id"]
    ).selectExpr(
        "file_id",
        "sheet_name",
        "previous.file_id AS previous_file_id",
        "id AS new_id",
        "previous.id AS old_id",
    )
    for side in ("new", "old"):
        pairs = pairs.join(
            sheets.selectExpr(f"staged_id AS {side}_id", f"json_data AS {side}_json"),
            f"{side}_id",
        )

    zipped_cells = F.map_zip_with(
        parse_comparable_cells("old_json"),
        parse_comparable_cells("new_json"),
        lambda _, old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    cells = pairs.filter("old_json <> new_json").select(
        *_PAIR_KEY, F.explode(zipped_cells).alias("address", "cell")
    )
    if staging.items is not None:
        cells = cells.unionByName(
            _pair_cells_by_address(
                staging, pairs.filter("old_json IS NULL OR new_json IS NULL")
            )
        )
    return cells.filter("NOT cell.old <=> cell.new").selectExpr(
        "file_id",
        "sheet_name",
        "address",
        "previous_file_id",
        """CASE WHEN cell.old IS NULL THEN 'added'
                WHEN cell.new IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type""",
        "cell.old.number_value AS old_number",
        "cell.new.number_value AS new_number",
        "cell.old.text_value AS old_text",
        "cell.new.text_value AS new_text",
    )


def _pair_cells_by_address(staging: Staging, pairs: DataFrame) -> DataFrame:
    """Return each cell's ``old`` and ``new`` value. Grouping by address distributes a sheet pair across all tasks."""
    sides = pairs.selectExpr(
        *_PAIR_KEY, "stack(2, 'old', old_id, 'new', new_id) AS (side, id)"
    )
    payloads = staging.item_by_item().select("id", "json_data").hint("merge")
    cells = payloads.join(broadcast_if_small(materialize(sides)), "id").select(
        *_PAIR_KEY,
        "side",
        F.explode(parse_comparable_cells("json_data")).alias("address", "cell"),
    )
    versions = (
        F.expr(f"max(if(side = '{side}', cell, NULL)) AS {side}")
        for side in ("old", "new")
    )
    return cells.groupBy(*_PAIR_KEY, "address").agg(F.struct(*versions).alias("cell"))


def resubmission_cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cells were added, removed or changed when a return was resubmitted under the same name."""
    return find_changed_cells(*read_staging(spark, data_dir, "file_registry"))


def group_related_files(registry: DataFrame) -> DataFrame:
    """Assign each file to a family: the connected component of files linked by a shared name or hash.

    Files with the same name are first collapsed into one node, so only duplicates under other names need edges.
    """
    nodes_by_name = registry.groupBy("file_name").agg(F.expr("min(id) AS node"))
    files = materialize(
        skew_safe_join(registry, nodes_by_name, "file_name").select(
            "id", "node", "hash", "file_events"
        )
    )
    components = connected_components(
        build_edges_from_links(files.selectExpr("node", "hash AS link"))
    )
    members = skew_safe_join(files, components, "node", "left").selectExpr(
        "*", "coalesce(component, node) AS family_id"
    )
    families = members.groupBy("family_id").agg(
        F.expr("count(*) AS family_size"),
        F.expr("count(DISTINCT hash) AS content_count"),
        F.expr(f"max(if(file_events = '{SUCCESS}', id, NULL)) AS latest_success_id"),
    )
    return skew_safe_join(
        members.selectExpr("id AS file_id", "family_id"), families, "family_id"
    ).select("file_id", *families.columns)


def resubmission_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group uploads of the same return into families, including corrections and duplicates."""
    return group_related_files(read_table(spark, data_dir, "file_registry"))


def resolve_company_identities(staged: DataFrame, registry: DataFrame) -> DataFrame:
    """Assign one identity to all operators transitively linked by a shared registration number or company name."""
    headers = with_cell_texts(
        filter_sheets_by_name(staged, *MONTHLY_SHEETS),
        number=REGISTRATION_CELL,
        name=COMPANY_CELL,
    )
    normalised_columns = [
        F.expr(f"nullif(lower(trim({column})), '') AS {column}")
        for column in ("number", "name")
    ]
    identifiers = with_file_metadata(headers, registry).select(
        operator_code("file_name").alias("node"), *normalised_columns
    )
    identifiers = materialize(identifiers.distinct())
    links = identifiers.selectExpr(
        "node",
        "explode(array_compact(array('number:' || number, 'name:' || name))) AS link",
    )
    members = skew_safe_join(
        identifiers, connected_components(build_edges_from_links(links)), "node", "left"
    ).selectExpr(
        "node AS operator_code", "coalesce(component, node) AS identity_code", "name"
    )
    identities = members.groupBy("identity_code").agg(
        F.expr("count(DISTINCT operator_code) AS operator_count"),
        F.expr("count(DISTINCT name) AS name_count"),
    )
    return skew_safe_join(
        members.drop("name").distinct(), identities, "identity_code"
    ).select("operator_code", *identities.columns)


def operator_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve which operator codes belong to the same company, using the headers of their returns."""
    staging, registry = read_staging(spark, data_dir, "file_registry")
    return resolve_company_identities(
        staging.cut_to(F.col("address").isin(REGISTRATION_CELL, COMPANY_CELL)), registry
    )
