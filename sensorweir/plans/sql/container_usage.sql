SELECT target_id, labels['name'] AS container, minute_start,
    sum(increase) FILTER (metric = 'container_cpu_usage_seconds_total') / 60 AS cpu_cores,
    sum(increase) FILTER (metric = 'container_network_receive_bytes_total') / 60 AS receive_rate,
    max(value) FILTER (metric = 'container_memory_usage_bytes') AS peak_memory
FROM (SELECT * FROM series_increases UNION ALL BY NAME SELECT * FROM series_points)
WHERE container IS NOT NULL
GROUP BY target_id, container, minute_start
HAVING coalesce(cpu_cores, receive_rate, peak_memory) IS NOT NULL
