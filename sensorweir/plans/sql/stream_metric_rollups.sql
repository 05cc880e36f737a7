SELECT target_id, metric, series, minute_start, count(*) AS samples, min(value) AS min_value,
    max(value) AS max_value, sum(value) AS sum_value, arg_max(value, ts) AS "last_value"
FROM series_points
GROUP BY ALL
