"""Sheet-level checks for routing, submitter details and template conformance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.addresses import address_column, address_row
from formflow.functions.dates import extract_year
from formflow.functions.payloads import cell_text
from formflow.functions.text import composed
from formflow.operators.forms import (
    BALANCE,
    COMPANY_CELL,
    FORMS,
    LOAD_YEAR,
    MONTH_HEADING_ROW,
    MONTHLY_SHEETS,
    REGISTRATION_CELL,
    TITLE_CELL,
)
from formflow.operators.joins import broadcast_if_small, skew_safe_join
from formflow.operators.layouts import VARIANT_KEY, Layouts, with_variant
from formflow.schemas import UNKNOWN
from formflow.sources.staging import (
    filter_sheets_by_name,
    get_registered_sheets,
    with_cell_texts,
    with_cells,
)
from formflow.sources.tables import read_staging, read_table
from formflow.storage.scratch import materialize

JANUARY_HEADINGS = ("jänner", "januar")

_COLUMN_A_PATTERN = "^A[0-9]"


def read_monthly_forms(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Layouts]:
    """Read the staged monthly forms of registered files, and their layouts. Large forms have one row per cell."""
    staging, registry, ranges = read_staging(
        spark, data_dir, "file_registry", "form_layouts"
    )
    return get_registered_sheets(
        staging.item_by_item(), registry, *MONTHLY_SHEETS
    ), Layouts(ranges)


def with_routes(staged: DataFrame) -> DataFrame:
    """Add each staged row's ``route`` and, if unrouted, the ``near_miss`` form matched by normalised name prefix."""
    name = F.col("sheet_name")
    normalised_name = F.col("loose_name")
    route = F.coalesce(
        F.when(name.isNull(), "csv"),
        *(F.when(name == form.sheet_name, form.target) for form in FORMS),
        F.lit("unrouted"),
    )
    near_miss = F.coalesce(
        *(
            F.when(normalised_name.startswith(form.sheet_name.lower()), form.target)
            for form in FORMS
        )
    )
    normalised_df = staged.withColumn("loose_name", F.lower(F.ltrim(composed(name))))
    return normalised_df.withColumns(
        {"route": route, "near_miss": F.when(route == "unrouted", near_miss)}
    ).drop("loose_name")


def route_by_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staged row's route, and the forms that are skipped only because a sheet was slightly renamed."""
    routed = with_routes(read_table(spark, data_dir, "staged_sheets"))
    return routed.selectExpr(
        "id AS staged_id", "file_id", "sheet_name", "route", "near_miss"
    )


def extract_form_headers(sheets: DataFrame) -> DataFrame:
    """Extract the submitter and the title year from each monthly form with a valid payload."""
    return (
        with_cell_texts(
            sheets,
            registration=REGISTRATION_CELL,
            title=TITLE_CELL,
            company=COMPANY_CELL,
        )
        .select(
            "staged_id", "file_id", "sheet_name", "registration", "title", "company"
        )
        .withColumn("title_year", extract_year("title").cast("int"))
        .selectExpr("*", f"coalesce(title_year <> {LOAD_YEAR}, false) AS year_differs")
    )


def return_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header of every monthly form, and flag the returns that the constant load year would misdate."""
    [staging] = read_staging(spark, data_dir)
    headers = staging.cut_to(
        F.col("address").isin(REGISTRATION_CELL, TITLE_CELL, COMPANY_CELL)
    )
    return extract_form_headers(filter_sheets_by_name(headers, *MONTHLY_SHEETS))


def validate_month_headings(sheets: DataFrame, layouts: Layouts) -> DataFrame:
    """Compare the column of the January heading with the column that the layout expects."""

    def is_january_heading(address: Column, cell: Column) -> Column:
        in_heading_row = address_row(address) == MONTH_HEADING_ROW
        return in_heading_row & F.lower(F.trim(cell_text(cell))).isin(*JANUARY_HEADINGS)

    heading_col = F.array_min(
        F.transform(
            F.map_keys(F.map_filter("cells", is_january_heading)), address_column
        )
    )
    sheet_headings = with_variant(with_cells(sheets)).withColumn(
        "heading_col", heading_col
    )
    return sheet_headings.join(layouts.variants(), VARIANT_KEY).selectExpr(
        "staged_id",
        "file_id",
        "sheet_name",
        "energy",
        "first_col AS layout_col",
        "heading_col",
        """CASE WHEN heading_col IS NULL THEN 'no_heading'
                WHEN heading_col = first_col THEN 'ok'
                ELSE 'shifted' END AS verdict""",
    )


def layout_mismatch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monthly forms whose months would be read from the wrong columns."""
    staging, registry, ranges = read_staging(
        spark, data_dir, "file_registry", "form_layouts"
    )
    headings = staging.cut_to(address_row("address") == MONTH_HEADING_ROW)
    return validate_month_headings(
        get_registered_sheets(headings, registry, *MONTHLY_SHEETS), Layouts(ranges)
    )


def find_drifted_labels(
    sheets: DataFrame, layouts: Layouts, large_cells: DataFrame | None = None
) -> DataFrame:
    """Find keys in one form's sheets whose column A label differs from the most common one for that energy type.

    The payload of a large sheet may be empty. Its labels are looked up in ``large_cells``.
    """
    column_a = F.map_entries(
        F.map_filter("cells", lambda address, _: address.rlike(_COLUMN_A_PATTERN))
    )
    labels = F.transform(
        column_a,
        lambda entry: F.struct(address_row(entry["key"]), cell_text(entry["value"])),
    )
    sheet_labels = materialize(
        with_cells(sheets).select(
            "staged_id",
            "sheet_name",
            "energy",
            F.map_from_entries(labels).alias("labels"),
        )
    )
    actual_labels = with_variant(sheet_labels).join(layouts.keys(), VARIANT_KEY)
    actual_labels = actual_labels.selectExpr(
        "*", "try_element_at(labels, row_no) AS found_label"
    )
    if large_cells is not None:
        large_sheet_labels = _extract_labels(large_cells)
        actual_labels = _fill_nulls_from_lookup(
            actual_labels, large_sheet_labels, ["staged_id", "row_no"], "found_label"
        )
    expected_labels = (
        actual_labels.filter("found_label IS NOT NULL")
        .groupBy("energy", "key_data", "found_label")
        .agg(F.expr("-count(*) AS rarity"))
        .groupBy("energy", "key_data")
        .agg(F.expr("min(struct(rarity, found_label)).found_label AS usual_label"))
    )
    expected_labels = broadcast_if_small(materialize(expected_labels))
    drifted = skew_safe_join(
        actual_labels, expected_labels, ["energy", "key_data"]
    ).filter("NOT found_label <=> usual_label")
    drifted = drifted.selectExpr(
        "staged_id",
        "key_data",
        "energy",
        "found_label",
        "usual_label",
        "array_min(map_keys(map_filter(labels, (label_row, label) -> label = usual_label))) AS usual_label_row",
    )
    if large_cells is None:
        return drifted
    grouped_by_label = large_sheet_labels.groupBy(
        "staged_id", F.expr("found_label AS usual_label")
    )
    first_rows = grouped_by_label.agg(F.expr("min(row_no) AS usual_label_row"))
    return _fill_nulls_from_lookup(
        drifted, first_rows, ["staged_id", "usual_label"], "usual_label_row"
    )


def template_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balance sheets whose row labels differ from the most common ones, e.g. because a row was inserted."""
    staging, registry, ranges = read_staging(
        spark, data_dir, "file_registry", "form_layouts"
    )
    sheets = get_registered_sheets(
        staging.cut_to(F.lit(False)), registry, BALANCE.sheet_name
    )
    return find_drifted_labels(
        sheets.filter(f"energy <> '{UNKNOWN}'"), Layouts(ranges), staging.large_cells()
    )


def _extract_labels(cells: DataFrame) -> DataFrame:
    row_no = address_row("address").alias("row_no")
    label = cell_text("cell").alias("found_label")
    return cells.filter(F.col("address").rlike(_COLUMN_A_PATTERN)).select(
        "staged_id", row_no, label
    )


def _fill_nulls_from_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], column: str
) -> DataFrame:
    """Fill nulls in ``column`` from ``lookup_df``, which must be unique on ``join_keys``."""
    joined = df.join(
        lookup_df.withColumnRenamed(column, "filling").hint("merge"), join_keys, "left"
    )
    return joined.withColumn(column, F.coalesce(column, "filling")).select(*df.columns)
