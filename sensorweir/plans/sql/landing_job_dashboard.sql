WITH jobs AS (
    SELECT target_id, regexp_extract(metric, '(?s)^metrics_(.+)_driver_streaming_(inputRate|latency)_Value$', 1) AS application,
        minute_start,
        avg(value) FILTER (ends_with(metric, 'inputRate_Value')) AS input_rate,
        avg(value) FILTER (ends_with(metric, 'latency_Value')) AS mean_latency_ms,
        max(value) FILTER (ends_with(metric, 'latency_Value')) AS max_latency_ms
    FROM series_points
    WHERE application != ''
    GROUP BY ALL
), heaps AS (
    SELECT site, minute_start, target_id AS worker, max(value) AS peak
    FROM series_points JOIN targets USING (target_id)
    WHERE metric = 'worker_heap_used_bytes'
    GROUP BY ALL
)
SELECT target_id, application, minute_start, site, input_rate, mean_latency_ms, max_latency_ms,
    count(worker) AS workers, sum(peak) AS heap_bytes
FROM jobs LEFT JOIN targets USING (target_id) LEFT JOIN heaps USING (site, minute_start)
GROUP BY ALL
