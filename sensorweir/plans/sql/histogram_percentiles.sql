SELECT metric, minute_start, max(estimate) FILTER (p = 50) AS p50, max(estimate) FILTER (p = 90) AS p90,
    max(estimate) FILTER (p = 99) AS p99
FROM bucket_percentiles
GROUP BY ALL
