SELECT metric, minute_start, le, total / 60 AS cumulative_rate,
    (total - lag(total, 1, 0) OVER (PARTITION BY metric, minute_start ORDER BY bound, le)) / 60 AS bucket_rate
FROM bucket_totals
