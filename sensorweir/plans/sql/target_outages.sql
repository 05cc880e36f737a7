WITH checks AS (
    SELECT target_id, ts, bool_or(value = 0) AS down
    FROM metric_samples
    WHERE metric = 'up' AND isfinite(value)
    GROUP BY ALL
), followed AS (
    SELECT *, min(ts) FILTER (NOT down) OVER (PARTITION BY target_id ORDER BY ts DESC) AS recovered_at FROM checks
)
SELECT target_id, min(ts) AS down_from, max(ts) AS last_down, recovered_at, count(*) AS scrapes, job
FROM followed
LEFT JOIN targets USING (target_id)
WHERE down
GROUP BY ALL
