"""Schemas for all inputs and for the tables whose columns this library defines."""

# Field names and types for the four feeds, in CSV column order. The first field is the row ID.
FEED_FIELDS = {
    "users": {
        "user_id": "bigint",
        "signup_date": "date",
        "country": "string",
        "acquisition_channel": "string",
    },
    "usage_events": {
        "event_id": "bigint",
        "user_id": "bigint",
        "event_ts": "timestamp_ntz",
        "event_type": "string",
        "storage_bytes": "bigint",
    },
    "subscriptions": {
        "subscription_id": "bigint",
        "user_id": "bigint",
        "plan_id": "string",
        "period_month": "date",
        "mrr_amount": "double",
    },
    "refunds": {
        "refund_id": "bigint",
        "subscription_id": "bigint",
        "period_month": "date",
        "refund_amount": "double",
    },
}
FEEDS = tuple(FEED_FIELDS)
ID_COLUMN = {feed: next(iter(fields)) for feed, fields in FEED_FIELDS.items()}

USAGE_FACT = "fct_usage_daily"
REVENUE_FACT = "fct_subscription_revenue"

CERTIFICATE_SCHEMA = """metric string, owner string, definition_source string,
    gates array<struct<name: string, status: string, detail: string>>,
    semantic_value double, reference_value double, variance_pct double, as_of string, checksum string"""


def _build_feed_schema(feed: str) -> str:
    """Return a feed's DDL schema, including the ``loaded_at`` ingestion timestamp."""
    return ", ".join(
        f"{name} {dtype}"
        for name, dtype in {**FEED_FIELDS[feed], "loaded_at": "timestamp_ntz"}.items()
    )


_SOURCE_STATE = "struct<max_event_date: date, row_count: bigint>"

SCHEMAS = {
    # Inputs.
    **{feed: _build_feed_schema(feed) for feed in FEEDS},
    "feed_lines": "line_id bigint, feed string, file_name string, line_no int, line_text string",
    "metric_registry": "metric string, owner string, grain string, kind string, definition_file string",
    # Certification submissions from other teams, and the evidence archive.
    "cert_runs": f"""run_id bigint, team string, as_of date, usage_source {_SOURCE_STATE},
        revenue_source {_SOURCE_STATE}""",
    "metric_definitions": """run_id bigint, metric string, metric_type string, inputs array<string>,
        definition_file string""",
    "metric_readings": """reading_id bigint, run_id bigint, metric string, owner string, grain string, kind string,
        definition_file string, semantic_value double, reference_value double, refund_total double""",
    "evidence_files": "file_id bigint, bundle_id bigint, team string, file_name string, content string",
    # Warehouse tables.
    "dim_user": "user_id bigint, signup_date date, country string, acquisition_channel string",
    "dim_plan": "plan_id string, plan_name string, list_mrr double, is_paid boolean",
    "dim_date": "date_day date, day date, week_start date, month_start date",
    "time_spine": "date_day date",
    USAGE_FACT: "user_id bigint, date_day date, is_active int, storage_bytes_day bigint",
    REVENUE_FACT: """subscription_id bigint, user_id bigint, plan_id string, month_start date, mrr_amount double,
        refund_amount double, net_amount double""",
    "ref_metric_values": "metric string, grain_date date, reference_value double",
    "cert_freshness": "source_name string, max_event_date date, row_count bigint, lag_days bigint, is_fresh boolean",
    # Outputs of other jobs.
    "user_sketches": "date_day date, sketch binary",
    "rejected_lines": "feed string, file_name string, line_text string, reason string",
    "load_report": """feed string, file_name string, loaded_rows bigint, rejected_rows bigint, empty_lines bigint,
        null_fields bigint""",
    "skipped_files": "file_name string, size bigint",
    "header_mismatches": "feed string, file_name string, header string, declared_header string",
    "periods": "metric string, period_start date, semantic_value double, reference_value double, status string",
    "stray_names": "run_id bigint, metric string, undefined boolean, unregistered boolean",
    "check_report": "table_name string, column_name string, check_name string, failures bigint, status string",
    "archived_certificates": f"file_id bigint, bundle_id bigint, team string, file_name string, {CERTIFICATE_SCHEMA}",
    "unreadable_certificates": "file_id bigint, bundle_id bigint, team string, file_name string, content string",
    "manifest_entries": "bundle_id bigint, file_name string, size bigint, digest string",
    "alerts": "metric string, owner string, as_of string, status string, failed_gates string",
}
