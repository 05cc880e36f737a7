SELECT topic, count(DISTINCT msg_partition) AS "partitions", count(*) AS messages, count(msg_key) AS keyed,
    sum(coalesce(octet_length(msg_value), 0))::BIGINT AS payload_bytes,
    min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts,
    max(in_partition) / (count(*) / count(DISTINCT msg_partition)) AS skew
FROM (SELECT *, count(*) OVER (PARTITION BY topic, msg_partition) AS in_partition FROM messages)
GROUP BY topic
