SELECT metric, job, minute_start, sum(increase) AS increase, sum(increase) / 60 AS rate,
    count(*) FILTER (was_reset) AS resets
FROM series_increases
LEFT JOIN targets USING (target_id)
WHERE string_split(metric, '_')[-1] IN ('count', 'total')
GROUP BY ALL
