WITH points AS (
    SELECT target_id, bean, ts, max(value) AS value,
        regexp_extract(bean, '^vm\.runtime<type=Collector, name=(.+)><>Collection(Count|Time)$', 1) AS collector
    FROM bean_samples
    WHERE isfinite(value) AND collector <> ''
    GROUP BY ALL
), steps AS (
    SELECT *, if(value < lag(value) OVER history, value, value - lag(value) OVER history) AS increase
    FROM points
    WINDOW history AS (PARTITION BY target_id, bean ORDER BY ts)
    QUALIFY epoch_us(ts) - epoch_us(lag(ts) OVER history) <= 60000000
)
SELECT target_id, collector, make_timestamptz(epoch_us(ts) // 60000000 * 60000000) AS minute_start,
    coalesce(sum(increase) FILTER (ends_with(bean, 'Count')), 0) AS collections,
    coalesce(sum(increase) FILTER (ends_with(bean, 'Time')), 0) AS gc_ms,
    gc_ms / 60000 AS overhead,
    gc_ms / nullif(collections, 0) AS mean_pause_ms
FROM steps
GROUP BY target_id, collector, minute_start
