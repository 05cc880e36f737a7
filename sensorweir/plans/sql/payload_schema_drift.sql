WITH objects AS (
    SELECT topic, ingest_ts, count(*) OVER (PARTITION BY topic) AS total,
        CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value END END AS payload
    FROM decoded_messages
), fields AS (
    SELECT *, unnest(if(payload IS NULL, [NULL],
        list_distinct(json_keys(payload) || ['device_id', 'battery_level', 'motion_detected', 'timestamp']))) AS field
    FROM objects
), typed AS (
    SELECT *, json_type(payload, '/' || field) AS parsed_as, CASE
        WHEN field IS NULL THEN 'unreadable'
        WHEN parsed_as IS NULL THEN 'missing'
        WHEN parsed_as = 'VARCHAR' THEN 'string'
        WHEN parsed_as LIKE '%INT' AND try_cast(payload ->> ('/' || field) AS INTEGER) IS NOT NULL THEN 'int'
        WHEN parsed_as LIKE '%INT' OR parsed_as = 'DOUBLE' THEN 'number'
        ELSE lower(parsed_as)
    END AS kind
    FROM fields
)
SELECT topic, field, kind AS json_type,
    concat(field, ' ', kind) IN ('device_id string', 'battery_level int', 'motion_detected boolean', 'timestamp string') AS expected,
    count(*) AS messages, count(*) / any_value(total) AS share, min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts
FROM typed
GROUP BY ALL
