-- Windows that close at the first send 10 seconds or more after they opened.
WITH RECURSIVE trace AS (
    SELECT * REPLACE (CASE WHEN impl = 'ckafka' THEN client_id END AS client_id) FROM sends
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY impl, run_id, topic, client_id) AS reporter FROM trace
), chain(reporter, opened_at, closed_at, step) AS (
    SELECT reporter, NULL::TIMESTAMPTZ, min(ts), 0 FROM numbered GROUP BY reporter
    UNION ALL
    SELECT c.reporter, c.closed_at, min(n.ts), c.step + 1
    FROM chain c
    JOIN numbered n ON n.reporter = c.reporter AND epoch_us(n.ts) >= epoch_us(c.closed_at) + 10000000
    GROUP BY c.reporter, c.closed_at, c.step
)
SELECT impl, run_id, topic, client_id, opened_at, closed_at,
    epoch_us(closed_at) - epoch_us(opened_at) AS length_us,
    count(*) AS msg_count,
    count(*) FILTER (is_error) AS error_count,
    count(*) FILTER (is_dropped) AS dropped_count,
    sum(coalesce(delay_us, 0)) AS delay_us
FROM chain c
JOIN numbered n ON n.reporter = c.reporter AND ts <= closed_at AND (ts > opened_at OR step = 1)
GROUP BY impl, run_id, topic, client_id, opened_at, closed_at
