SELECT metric, target_id, series, stddev,
    row_number() OVER (PARTITION BY metric ORDER BY round(stddev, 6) DESC, lower(series), series, target_id)::INTEGER AS spread_rank,
    row_number() OVER (PARTITION BY metric ORDER BY lower(series), series, target_id)::INTEGER AS name_rank
FROM (
    SELECT metric, target_id, series, if(min(value) = max(value), 0, stddev_pop(value)) AS stddev
    FROM series_points
    GROUP BY ALL
)
