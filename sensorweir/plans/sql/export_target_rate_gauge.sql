WITH instants AS (
    SELECT run_id, topic, started_at AS ts FROM producer_runs
    UNION
    SELECT run_id, topic, valid_from
    FROM setting_changes
    JOIN producer_runs USING (run_id)
    WHERE valid_from > started_at
        AND isfinite(try_cast(regexp_extract(rate_text, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE))
)
SELECT i.run_id, topic, 'kafka_producer_lambda' AS metric, ts, coalesce(rate, 5) AS value
FROM instants i
LEFT JOIN setting_periods s ON s.run_id = i.run_id AND ts >= valid_from AND ts < coalesce(valid_to, 'infinity')
