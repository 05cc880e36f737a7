WITH placed AS (
    SELECT *, gap_us / 1e6 AS gap, count(*) OVER client AS n,
        row_number() OVER (client ORDER BY gap_us) AS i,
        1 - exp(-gap_us / avg(gap_us) OVER client) AS expected
    FROM send_pauses
    WINDOW client AS (PARTITION BY run_id, client_id)
)
SELECT run_id, client_id, count(*) AS gaps, 1 / avg(gap) AS fitted_rate,
    stddev_pop(gap) / avg(gap) AS variation,
    max(greatest(i / n - expected, expected - (i - 1) / n)) AS distance
FROM placed
WHERE n >= 30
GROUP BY ALL
