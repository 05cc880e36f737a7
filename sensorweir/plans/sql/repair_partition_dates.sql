SELECT r.date AS old_date, local_date AS date, hour, count(*) AS readings,
    r.date IS DISTINCT FROM local_date AS moved
FROM timed_readings r
WHERE source = 'archive'
GROUP BY ALL
