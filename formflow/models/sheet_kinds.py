"""Classify sheets by their cell contents when the file or tab name does not identify them.

Both classifiers are naive Bayes over a sheet's captions and the columns that contain numbers. A quarter of
the labelled files is held out by content hash, so that duplicate files never leak across the train/test
split and accuracy can be evaluated on each run. The model is a table of token counts with no size limit.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formflow.functions.payloads import cell_text
from formflow.operators.forms import FORMS, MONTHLY_SHEETS
from formflow.operators.joins import skew_safe_join
from formflow.schemas import ELECTRICITY, GAS, UNKNOWN
from formflow.sources.staging import get_registered_sheets, with_cells
from formflow.sources.tables import read_staging
from formflow.storage.scratch import materialize

OTHER_LABEL = "other"
# Template tabs that are not loaded: cover, outages and notes.
OTHER_SHEETS = ("Deckblatt", "MM_Ausfall", "Notizen")

# Without this cutoff, hundreds of supplier rows in a large submission would outweigh the few captions
# that distinguish the energy types.
MIN_TEMPLATE_TOKEN_SHARE = 0.2

_SMOOTHING = 0.1
_DATA_SPLIT_SQL = "CASE WHEN label IS NULL THEN 'predict' WHEN hash RLIKE '^[0-3]' THEN 'test' ELSE 'train' END AS data_split"
# Each caption yields positional tokens and word tokens; the latter are robust to inserted rows. The constant
# token 'sheet' ensures that every sheet has at least one in-vocabulary token.
_TOKENS_SQL = r"""array_distinct(array_append(flatten(transform(map_entries(texts), cell -> if(
    cell.value IS NULL,
    array('number in ' || trim(TRAILING '0123456789' FROM cell.key)),
    array('text in ' || cell.key, cell.key || '=' || cell.value) || regexp_extract_all(cell.value, r'\p{L}+', 0)
))), 'sheet')) AS tokens"""


def build_labelled_examples(
    sheets: DataFrame, label: Column, large_cells: DataFrame | None = None
) -> DataFrame:
    """Materialize the valid sheets with their ``label`` (null if unknown), ``data_split``, ``tokens`` and ``token_count``.

    A large sheet has one row with only the count, plus one row per token with a null ``token_count``.
    """
    sheets = sheets.withColumn("label", label).selectExpr("*", _DATA_SPLIT_SQL)
    metadata_columns = [
        "staged_id",
        "file_id",
        "sheet_name",
        "energy",
        "label",
        "data_split",
    ]
    texts = with_cells(sheets).withColumn(
        "texts", F.transform_values("cells", lambda _, cell: cell_text(cell))
    )
    examples = materialize(texts.selectExpr(*metadata_columns, _TOKENS_SQL)).withColumn(
        "token_count", F.size("tokens")
    )
    if large_cells is None:
        return examples
    large_sheets = materialize(
        sheets.filter("json_data IS NULL").select(*metadata_columns)
    )
    return examples.unionByName(
        skew_safe_join(
            _tokenize_cells(large_cells).hint("merge"), large_sheets, "staged_id"
        )
    )


def _tokenize_cells(cells: DataFrame) -> DataFrame:
    cell_tokens = cells.withColumn(
        "texts", F.create_map("address", cell_text("cell"))
    ).selectExpr("staged_id", _TOKENS_SQL)
    tokens = materialize(
        cell_tokens.selectExpr("staged_id", "explode(tokens) AS token").distinct()
    )
    counts = tokens.groupBy("staged_id").agg(F.expr("count(*) AS token_count"))
    return counts.unionByName(
        tokens.selectExpr("staged_id", "array(token) AS tokens"),
        allowMissingColumns=True,
    )


def _get_sheet_token_counts(examples: DataFrame) -> DataFrame:
    """Return each sheet with its ``token_count``. If that column is missing, assume one row holds all of a sheet's tokens."""
    if "token_count" not in examples.columns:
        examples = examples.withColumn("token_count", F.size("tokens"))
    return examples.filter("token_count IS NOT NULL").drop("tokens")


def count_training_labels(examples: DataFrame) -> dict[str, int]:
    """Return the number of training sheets per label, sorted by label."""
    return dict(
        sorted(
            _get_sheet_token_counts(examples)
            .filter("data_split = 'train'")
            .groupBy("label")
            .count()
            .collect()
        )
    )


def with_probabilities(
    examples: DataFrame, label_counts: Mapping[str, int], min_sheets: float = 1
) -> DataFrame:
    """Add ``probabilities``, one per label from ``count_training_labels``. Requires at least two labels.

    Tokens that occur in at least ``min_sheets`` training sheets are used as features; the default keeps them all.
    """
    label_columns = {f"label{i}": label for i, label in enumerate(label_counts)}
    tokens = examples.selectExpr(
        "staged_id", "label", "data_split", "explode(tokens) AS token"
    )
    by_token = tokens.filter("data_split = 'train'").groupBy("token")
    token_counts = by_token.agg(
        *(
            F.count_if(F.col("label") == label).alias(name)
            for name, label in label_columns.items()
        )
    )
    token_counts = materialize(
        token_counts.filter(f"{' + '.join(label_columns)} >= {min_sheets}")
    )
    totals = token_counts.agg(
        *(F.sum(F.col(name) + _SMOOTHING) for name in label_columns)
    ).first()

    # Decimal sums are order-independent, so identical sheets get identical scores.
    scores = [
        F.sum(F.log((F.col(name) + _SMOOTHING) / total).cast("decimal(8,5)"))
        + math.log(label_counts[label])
        for (name, label), total in zip(label_columns.items(), totals)
    ]
    scored = (
        skew_safe_join(tokens, token_counts, "token")
        .groupBy("staged_id")
        .agg(F.array(*scores).alias("scores"))
    )
    # A sheet's tokens are highly correlated, so scale the scores by sqrt(token_count) to avoid overconfidence.
    odds_sql = "transform(scores, score -> exp((score - array_max(scores)) / sqrt(token_count))) AS odds"
    probabilities_sql = "transform(odds, odd -> odd / aggregate(odds, 0D, (total, next) -> total + next)) AS probabilities"
    sheets = _get_sheet_token_counts(examples)
    return (
        sheets.join(scored, "staged_id")
        .selectExpr("*", odds_sql)
        .selectExpr(*sheets.columns, probabilities_sql)
    )


def predict_energy_types(
    sheets: DataFrame,
    min_token_share: float = MIN_TEMPLATE_TOKEN_SHARE,
    large_cells: DataFrame | None = None,
) -> DataFrame:
    """Predict each file's ``gas_probability``: the mean over its sheets, or the gas prior if training has only one class.

    A token is treated as part of a template if its document frequency is at least ``min_token_share`` times
    the number of training sheets in the minority class.
    """
    examples = build_labelled_examples(
        sheets, F.expr(f"nullif(energy, '{UNKNOWN}')"), large_cells
    )
    label_counts = count_training_labels(examples)
    labels = list(label_counts)
    if len(labels) > 1:
        scored = with_probabilities(
            examples,
            label_counts,
            min_sheets=min_token_share * min(label_counts.values()),
        )
        scored = scored.withColumn("gas", F.get("probabilities", labels.index(GAS)))
    else:
        scored = examples.withColumn(
            "gas", F.lit(float(labels == [GAS]) if labels else 0.5)
        )
    # Decimal sums are order-independent, so identical files get identical probabilities.
    files = scored.groupBy("file_id", "energy", "data_split").agg(
        F.expr("double(avg(CAST(gas AS DECIMAL(13, 12)))) AS gas_probability")
    )
    prediction_sql = (
        f"if(gas_probability >= 0.5, '{GAS}', '{ELECTRICITY}') AS predicted_energy"
    )
    return files.selectExpr(
        "file_id", "energy", "data_split", prediction_sql, "gas_probability"
    )


def classify_unknown_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify submissions as gas or electricity from their monthly forms, including files whose name gives no energy type."""
    staging, registry = read_staging(spark, data_dir, "file_registry")
    sheets = get_registered_sheets(staging.rows, registry, *MONTHLY_SHEETS)
    return predict_energy_types(sheets, large_cells=staging.large_cells())


def predict_forms(sheets: DataFrame, large_cells: DataFrame | None = None) -> DataFrame:
    """Predict the form type of each valid sheet, training on the sheets that have standard tab names."""
    labels_by_sheet = {form.sheet_name: form.target for form in FORMS} | dict.fromkeys(
        OTHER_SHEETS, OTHER_LABEL
    )
    label_map = F.map_from_arrays(
        F.lit(list(labels_by_sheet)), F.lit(list(labels_by_sheet.values()))
    )
    examples = build_labelled_examples(
        sheets, F.try_element_at(label_map, "sheet_name"), large_cells
    )
    label_counts = count_training_labels(examples)
    labels = list(label_counts)
    if len(labels) > 1:
        scored = with_probabilities(examples, label_counts)
    else:
        scored = examples.withColumn("probabilities", F.lit([float(len(labels))]))
    best_index = F.expr("int(array_position(probabilities, array_max(probabilities)))")
    return scored.select(
        "staged_id",
        "sheet_name",
        F.expr("label AS known_form"),
        "data_split",
        F.element_at(F.lit(labels or [OTHER_LABEL]), best_index).alias(
            "predicted_form"
        ),
        F.expr("array_max(probabilities) AS confidence"),
    )


def recognise_renamed_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify forms that the transforms skip because their tab was renamed."""
    staging, registry = read_staging(spark, data_dir, "file_registry")
    return predict_forms(
        get_registered_sheets(staging.rows, registry), staging.large_cells()
    )
