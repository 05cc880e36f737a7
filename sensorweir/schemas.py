"""Explicit schema definitions. The library never infers a schema from data."""

MESSAGE_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, "
    "ingest_ts timestamp, timestamp_type int"
)
READING_SCHEMA = (
    "device_id string, battery_level int, motion_detected boolean, timestamp string"
)
SEND_SCHEMA = (
    "run_id bigint, topic string, impl string, client_id string, seq bigint, ts timestamp, "
    "is_error boolean, is_dropped boolean, delay_us bigint"
)
RAW_ARCHIVE_SCHEMA = "value string, timestamp timestamp"
POSITIONS_SCHEMA = "topic string, msg_partition int, next_offset bigint"
LISTING_SCHEMA = (
    "file_path string, size_bytes bigint, modified_at timestamp, file_text string"
)

# Partition columns shared by all landed tables.
PARTITION_SCHEMA = "date date, hour int"
PARTITION_COLUMNS = ("date", "hour")

TABLE_SCHEMAS = {
    "messages": MESSAGE_SCHEMA,
    "readings": (
        "device_id string, battery_level int, motion_detected boolean, timestamp_text string"
    ),
    "producer_runs": (
        "run_id bigint, topic string, impl string, started_at timestamp, acks string, "
        "codec string, idempotence boolean, linger_ms int, batch_size int"
    ),
    "setting_changes": (
        "change_id bigint, run_id bigint, valid_from timestamp, rate_text string, "
        "producers_text string"
    ),
    "sends": SEND_SCHEMA,
    "send_deliveries": f"{SEND_SCHEMA}, delivered_at timestamp",
    "producer_logs": "run_id bigint, file_name string, line_no bigint, line_text string",
    "scrape_targets": (
        "target_id bigint, job string, instance string, interval_s int, labels map<string,string>"
    ),
    "metric_samples": (
        "target_id bigint, metric string, labels map<string,string>, ts timestamp, value double"
    ),
    "bean_samples": "target_id bigint, agent string, bean string, ts timestamp, value double",
    "rename_rules": (
        "rule_order bigint, agent string, bean_pattern string, name_template string, "
        "label_templates map<string,string>, metric_type string"
    ),
    "checkpoint_files": "file_path string, modified_at timestamp, file_text string",
    "store_objects": LISTING_SCHEMA,
}
