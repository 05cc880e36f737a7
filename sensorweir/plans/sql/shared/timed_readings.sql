-- Readings of both sources with their instant, the date as written and the local hour.
WITH texts AS (
    SELECT *, regexp_extract("timestamp",
        '^\s*(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?)?\s*$',
        ['day', 'clock', 'shift']) AS part
    FROM (
        SELECT 'topic' AS source, * FROM parsed_messages
        UNION ALL BY NAME
        SELECT 'archive' AS source, * RENAME (timestamp_text AS "timestamp") FROM readings
    )
), wall_clocks AS (
    SELECT *,
        try_cast(trim(part.day || ' ' || part.clock) AS TIMESTAMP) AS wall,
        CASE WHEN part.shift = 'Z' THEN 0
            ELSE try_cast(part.shift[1:3] AS INTEGER) * 60 + try_cast(part.shift[1] || part.shift[5:6] AS INTEGER)
        END AS shift_minutes
    FROM texts
), instants AS (
    SELECT *, CASE
        WHEN shift_minutes IS NOT NULL THEN timezone('UTC', wall - to_minutes(shift_minutes))
        WHEN timezone('America/Chicago', timezone('America/Chicago', wall) - INTERVAL 1 HOUR) = wall
            THEN timezone('America/Chicago', wall) - INTERVAL 1 HOUR
        ELSE timezone('America/Chicago', wall)
    END AS event_ts
    FROM wall_clocks
)
SELECT * EXCLUDE (part, wall, shift_minutes),
    wall::DATE AS date,
    hour(timezone('America/Chicago', event_ts))::INTEGER AS hour,
    timezone('America/Chicago', event_ts)::DATE AS local_date
FROM instants
