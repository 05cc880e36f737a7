SELECT target_id, ts AS gap_start, gap_end, job, round(distance)::BIGINT - 1 AS missed
FROM (
    SELECT *, lead(ts) OVER (PARTITION BY target_id ORDER BY ts) AS gap_end,
        (epoch_us(gap_end) - epoch_us(ts)) / (if(interval_s > 0, interval_s, 5) * 1e6) AS distance
    FROM (SELECT DISTINCT target_id, ts FROM metric_samples)
    JOIN scrape_targets USING (target_id)
)
WHERE distance > 1.5
