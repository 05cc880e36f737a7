WITH measured AS (
    SELECT *, epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY run_id)) - 30000000 AS warm_us FROM sends
), periods AS (
    SELECT run_id, count(*) AS sent, count(*) FILTER (is_error) AS failed, max(warm_us) AS length_us
    FROM measured
    WHERE warm_us >= 0
    GROUP BY run_id
    HAVING length_us > 0
)
SELECT impl,
    if(coalesce(r.idempotence, true), 'all', lower(coalesce(r.acks, 'all'))) AS acks,
    lower(coalesce(r.codec, 'zstd')) AS codec,
    coalesce(r.idempotence, true) AS idempotence,
    coalesce(r.linger_ms, 10) AS linger_ms,
    coalesce(r.batch_size, 131072) AS batch_size,
    count(*) AS runs,
    sum(sent)::BIGINT AS messages,
    sum(failed)::BIGINT AS errors,
    sum(length_us) / 1e6 AS seconds,
    sum(sent) / (sum(length_us) / 1e6) AS throughput,
    sum(failed) / (sum(length_us) / 1e6) AS error_rate
FROM periods
JOIN producer_runs r USING (run_id)
GROUP BY ALL
