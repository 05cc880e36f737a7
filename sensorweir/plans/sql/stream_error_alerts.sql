WITH marked AS (
    SELECT *, lag(value) OVER history <= 0.2 OR epoch_us(ts) - epoch_us(lag(ts) OVER history) > 60000000 AS opens
    FROM series_points
    WHERE metric = 'kafka_producer_error_rate'
    WINDOW history AS (PARTITION BY target_id, series ORDER BY ts)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY target_id, series ORDER BY ts) AS episode
    FROM marked
    WHERE value > 0.2
)
SELECT target_id, series, started_at,
    min(ts) FILTER (epoch_us(ts) - epoch_us(started_at) >= 30000000) AS fired_at,
    max(ts) AS last_ts, max(value) AS peak
FROM (SELECT *, min(ts) OVER (PARTITION BY target_id, series, episode) AS started_at FROM numbered)
GROUP BY target_id, series, started_at
HAVING fired_at IS NOT NULL
