WITH points AS (
    SELECT target_id, bean, ts, max(value) AS value,
        make_timestamptz(epoch_us(ts) // 60000000 * 60000000) AS minute_start
    FROM bean_samples
    WHERE agent = 'broker' AND isfinite(value)
    GROUP BY ALL
), named AS (
    SELECT *, regexp_extract(bean, '^' || pattern || '$', 1) AS legend,
        CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER series) <= 60000000 THEN value - lag(value) OVER series END AS change,
        lead(minute_start) OVER series IS DISTINCT FROM minute_start AS is_latest
    FROM points
    JOIN (VALUES
        ('bytes_in', 'mq\.server<type=TopicTraffic, name=BytesInPerSec, topic=([^,]+)><>Value'),
        ('request_ms', 'mq\.request<type=Timing, name=TotalMs, request=([^,]+)><>Value'),
        ('throttle_ms', 'mq\.server<type=Quota, name=ThrottleMs, client-id=([^,]+)><>Value'),
        ('log', 'mq\.log<type=Segment, name=Size, topic=([^,]+), partition=[0-9]+><>Value')
    ) panels(panel, pattern) ON regexp_full_match(bean, pattern)
    WINDOW series AS (PARTITION BY target_id, bean ORDER BY ts)
)
SELECT panel, target_id, legend, minute_start, avg(value) AS value FROM named WHERE panel != 'log' GROUP BY ALL
UNION ALL
SELECT 'log_bytes', target_id, legend, minute_start, sum(value) FROM named WHERE panel = 'log' AND is_latest GROUP BY ALL
UNION ALL
SELECT 'log_growth', target_id, legend, minute_start, sum(change) / 60 FROM named WHERE panel = 'log' AND change IS NOT NULL GROUP BY ALL
