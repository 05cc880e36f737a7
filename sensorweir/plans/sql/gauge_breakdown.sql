SELECT step_ts, labels['name'] AS label_value, avg(value) AS avg_value, min(value) AS min_value,
    max(value) AS max_value, count(*) AS series_count
FROM series_steps
WHERE metric = 'container_memory_usage_bytes'
GROUP BY ALL
