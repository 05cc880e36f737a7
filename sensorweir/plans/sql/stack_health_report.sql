SELECT *, messages > 0 AND batches > 0 AND data_files > 0 AS complete
FROM (VALUES ('topic-json', 'json'), ('topic-parq', 'parquet')) paths(topic, sink),
    LATERAL (
        SELECT count(DISTINCT msg_partition) AS "partitions", count(*) AS messages, max(ingest_ts) AS last_message_at
        FROM messages m WHERE m.topic = paths.topic
    ),
    LATERAL (
        SELECT count(*) AS batches, max(modified_at) AS last_batch_at
        FROM batch_files WHERE ends_with("checkpoint", '/' || sink || '-checkpoint')
    ),
    LATERAL (
        SELECT count(*) AS data_files, max(modified_at) AS last_file_at
        FROM data_files WHERE ends_with(landed_table, '/' || sink)
    )
