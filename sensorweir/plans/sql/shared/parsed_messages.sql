-- The four fields of each payload; null where missing or mistyped.
SELECT * EXCLUDE (payload),
    payload ->> '$.device_id' AS device_id,
    CASE WHEN json_type(payload, '$.battery_level') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(payload ->> '$.battery_level' AS INTEGER) END AS battery_level,
    CASE WHEN json_type(payload, '$.motion_detected') = 'BOOLEAN'
        THEN (payload ->> '$.motion_detected') = 'true' END AS motion_detected,
    payload ->> '$.timestamp' AS "timestamp"
FROM (SELECT *, CASE WHEN json_valid(value) THEN value ELSE '{}' END AS payload FROM decoded_messages)
