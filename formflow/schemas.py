"""Schemas and column value constants for the tables that the jobs read and write."""

PROCESSING = "Processing"
SUCCESS = "Success"
FAILED = "Failed"
GAS = "Gas"
ELECTRICITY = "Strom"
UNKNOWN = "Unknown"
# Failure reason for a file that was marked Failed on request. Such files are never reloaded.
WITHDRAWN = "withdrawn"

# Metric codes of the monthly forms.
GAS_DELIVERY_KEY = "2022"
GAS_LOSSES_KEY = "2025"
GAS_HOUSEHOLDS_KEY = "2028"
GAS_LOAD_METERED_KEY = "2031"
GAS_OTHER_CONSUMERS_KEY = "2032"
GAS_SWITCHES_KEY = "1652"
ELECTRICITY_DELIVERY_KEY = "1633"
ELECTRICITY_SWITCHES_KEY = "1"

# ``file_data_id`` is the registry id. ``staged_id`` traces a fact to its sheet; imported rows lack it.
MONTHLY_FACTS_SCHEMA = "file_data_id BIGINT, jahr STRING, monat STRING, key_data STRING, value_data DOUBLE, staged_id BIGINT"
GRID_LEVEL_FACTS_SCHEMA = (
    "file_id BIGINT, ckey STRING, ebene STRING, ebene_titel STRING, endverbraucher_wv STRING, "
    "einspeiser STRING, pumpspeicher STRING, kommentar STRING"
)
STAGING_SCHEMA = "id BIGINT, file_id BIGINT, sheet_name STRING, time_created TIMESTAMP_NTZ, json_data STRING"
CURRENT_FIGURES_SCHEMA = (
    "operator_code STRING, jahr STRING, monat STRING, key_data STRING, file_data_id BIGINT, "
    "value_data DOUBLE, change_type STRING"
)
METER_READINGS_SCHEMA = "staged_id BIGINT, file_id BIGINT, record_no BIGINT, zaehlpunkt STRING, monat STRING, menge DOUBLE"

# A file's hash is immutable. Including it in the key enables bucket pruning on updates.
REGISTRY_KEY = ["id", "hash"]

TABLE_SCHEMAS = {
    # Uploads
    "inbox_objects": "file_path STRING, modified_at TIMESTAMP_NTZ, content BINARY",
    "inbox_listings": "polled_at TIMESTAMP_NTZ, file_path STRING, size_bytes BIGINT, etag STRING",
    "inbox_updates": "file_path STRING, modified_at TIMESTAMP_NTZ, content BINARY",
    "inbox_index": "file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ, hash STRING, poll_no INT",
    "last_poll": "file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ, hash STRING, action STRING",
    "inbox_cursor": "file_path STRING",
    "ingest_requests": "request_id BIGINT, file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ",
    "uploads": (
        "file_path STRING, etag STRING, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, size_bytes BIGINT"
    ),
    "upload_requests": "file_path STRING, etag STRING",
    "user_exports": "file_path STRING, content STRING",
    # Ingest
    "intake_log": (
        "file_path STRING, file_name STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ, hash STRING, "
        "outcome STRING, file_id BIGINT, file_events STRING, energy STRING, staged_rows BIGINT, "
        "item_count BIGINT"
    ),
    "file_registry": (
        "id BIGINT, file_name STRING, hash STRING, file_events STRING, energy STRING, file_path STRING"
    ),
    "staged_sheets": STAGING_SCHEMA,
    "staged_history": STAGING_SCHEMA,
    # Cells or records of staged payloads that are too large for ``json_data``. Records have no address.
    "staged_items": "staged_id BIGINT, file_id BIGINT, row_no BIGINT, address STRING, json_value STRING",
    # Source files that are too large to store inline are stored separately at ``location``.
    "archive": "file_path STRING, file_name STRING, hash STRING, reason STRING, content BINARY, location STRING",
    "rejects": "file_path STRING, hash STRING, sheet_index INT, sheet_name STRING, reason STRING",
    # Transform
    "form_layouts": (
        "layout_id BIGINT, sheet_name STRING, energy_variant STRING, first_key INT, last_key INT, "
        "first_row INT, first_col INT"
    ),
    "file_status": "file_id BIGINT, hash STRING, batch_no BIGINT, file_events STRING, reason STRING, bad_values BIGINT",
    "quarantine": (
        "file_id BIGINT, staged_id BIGINT, sheet_name STRING, reason STRING, address STRING, raw_value STRING"
    ),
    "balance_history": MONTHLY_FACTS_SCHEMA,
    "switching_history": MONTHLY_FACTS_SCHEMA,
    "grid_level_history": GRID_LEVEL_FACTS_SCHEMA,
    "balance_quarantine": MONTHLY_FACTS_SCHEMA,
    "switching_quarantine": MONTHLY_FACTS_SCHEMA,
    "grid_level_quarantine": GRID_LEVEL_FACTS_SCHEMA,
    "meter_readings": METER_READINGS_SCHEMA,
    "meter_reading_quarantine": METER_READINGS_SCHEMA,
    # Derived
    "current_balance": CURRENT_FIGURES_SCHEMA,
    "current_balance_sources": "file_id BIGINT, staged_id BIGINT, energy STRING",
    "current_switching": CURRENT_FIGURES_SCHEMA,
    "daily_files": "load_day DATE, energy STRING, file_id BIGINT",
    "daily_load_metrics": (
        "load_day DATE, energy STRING, staged_rows BIGINT, csv_rows BIGINT, file_count BIGINT, "
        "payload_bytes BIGINT"
    ),
    # Stored at the destination
    "delivery_ledger": (
        "target STRING, file_id BIGINT, run_no INT, action STRING, row_count BIGINT, digest BIGINT, "
        "stale_rows BIGINT, fresh_rows BIGINT"
    ),
    "delivery_progress": "source STRING, run_no INT, published_batch BIGINT, corrected_batch BIGINT",
    "publish_runs": "run_no INT, target_table STRING, row_count BIGINT",
}

# Each table is bucketed by the column used for lookups and updates.
STRING_PARTITION_KEYS = {
    **dict.fromkeys(["file_registry", "file_status", "intake_log"], "hash"),
    **dict.fromkeys(["inbox_index", "uploads", "upload_requests"], "file_path"),
    **dict.fromkeys(["current_balance", "current_switching"], "operator_code"),
}
# File ids increase with each batch, so appends are already clustered by id. These tables are bucketed only on rewrite.
FILE_ID_PARTITION_KEYS = {
    **dict.fromkeys(
        [
            "staged_sheets",
            "staged_history",
            "staged_items",
            "quarantine",
            "delivery_ledger",
        ],
        "file_id",
    ),
    **dict.fromkeys(["balance_history", "switching_history"], "file_data_id"),
    **dict.fromkeys(["grid_level_history", "current_balance_sources"], "file_id"),
}
PARTITION_KEYS = STRING_PARTITION_KEYS | FILE_ID_PARTITION_KEYS
FILE_ID_COLUMNS = ("file_id", "file_data_id", "id")
