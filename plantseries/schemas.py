"""Fixed schemas of the input tables, and the key columns that the operators share."""

SERIES_KEY = ("server_name", "tag_name")
PLANT_KEY = ("profile", "plant_name")
ASSET_KEY = (*PLANT_KEY, "asset_name")
CHANNEL_KEY = (*ASSET_KEY, "tag_name")
FILE_COLUMN_KEY = (*CHANNEL_KEY, "statistic")
LEDGER_KEY = (*PLANT_KEY, "tag_name")
SHEET_KEY = ("workbook_id", "sheet_name")

CHANNEL_SCHEMA = ", ".join(f"{name} string" for name in CHANNEL_KEY)

TABLES = {
    "tag_samples": (
        "sample_id bigint, server_name string, tag_name string, ts timestamp, value_num double, "
        "value_text string, is_good boolean, arrived_at timestamp"
    ),
    "tag_catalog": (
        "point_id bigint, server_name string, tag_name string, point_type string, eng_unit string, "
        "short_descriptor string, ext_descriptor string, "
        "point_attributes array<struct<attr_name: string, attr_value: string>>"
    ),
    "api_pages": (
        "page_id bigint, request_id bigint, server_name string, endpoint string, aggregate_name string, "
        "sent_token string, fetched_at timestamp, body_text string"
    ),
    "channel_rows": (
        "row_id bigint, workbook_id bigint, profile string, plant_name string, server_name string, "
        "plant_start string, asset_name string, plant_power_tag string, tag_cells array<string>"
    ),
    "sheet_cells": "workbook_id bigint, sheet_name string, row_no int, col_no int, cell_text string",
    "draft_workbooks": "workbook_id bigint, file_name string, received_at timestamp, file_bytes binary",
    "tag_map": "line_id bigint, profile string, old_tag string, new_tag string",
    "upload_ledger": "profile string, plant_name string, tag_name string, last_upload_time string, run_time string",
    "staged_files": (
        "file_id bigint, profile string, plant_name string, asset_name string, file_path string, "
        "window_start timestamp, last_ts timestamp, tag_names array<string>, size_bytes bigint, staged_at timestamp"
    ),
    "upload_receipts": (
        "receipt_id bigint, file_id bigint, attempt_no int, attempted_at timestamp, delivered boolean, "
        "error_text string"
    ),
    "value_probes": "probe_id bigint, server_name string, tag_name string, probe_ts timestamp, retrieval_mode string",
    "tag_searches": "search_id bigint, server_name string, name_pattern string, under_path string, search_text string",
}
TABLES["tracker_pages"] = f"{TABLES['api_pages']}, aggregate_interval string"
TABLES["site_workbooks"] = TABLES["draft_workbooks"]
