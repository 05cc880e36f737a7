WITH spans AS (
    SELECT run_id, impl, epoch_us(min(ts)) + 30000000 AS since, epoch_us(max(ts)) AS until FROM sends GROUP BY ALL
), history AS (
    SELECT run_id, epoch_us(valid_from) AS valid_from, epoch_us(valid_to) AS valid_to, rate, threads FROM setting_periods
    UNION ALL
    SELECT run_id, NULL, epoch_us(min(valid_from)), 5, 2 FROM spans LEFT JOIN setting_changes USING (run_id) GROUP BY run_id
), periods AS (
    SELECT run_id, impl, rate, if(impl = 'kpython', 1, threads) AS threads,
        greatest(since, valid_from) AS opens, least(until, valid_to) AS closes
    FROM spans JOIN history USING (run_id)
    WHERE opens < closes
), counted AS (
    SELECT p.*, count(ts) AS sent, count(*) FILTER (is_error) AS failed
    FROM periods p
    LEFT JOIN sends s ON s.run_id = p.run_id AND s.impl = p.impl AND epoch_us(ts) >= opens AND epoch_us(ts) < closes
    GROUP BY ALL
), totals AS (
    SELECT impl, rate, threads, count(DISTINCT run_id) AS runs, sum(closes - opens) / 1e6 AS seconds,
        sum(sent)::BIGINT AS messages, sum(failed)::BIGINT AS errors
    FROM counted
    GROUP BY ALL
)
SELECT *, messages / seconds AS throughput, errors / seconds AS error_rate,
    throughput / nullif(arg_min(throughput, nullif(threads, 0)) OVER (PARTITION BY impl, rate), 0) AS speedup
FROM totals
