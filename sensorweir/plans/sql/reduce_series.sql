SELECT target_id, metric, series, count(*) AS samples, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS avg_value, arg_max(value, ts) AS current_value, sum(value) AS total_value
FROM series_points
GROUP BY ALL
