WITH raised AS (
    SELECT metric, minute_start, bound,
        max(sum(total)) OVER (PARTITION BY metric, minute_start ORDER BY bound) AS reached
    FROM bucket_totals
    GROUP BY metric, minute_start, bound
), buckets AS (
    SELECT *,
        lag(bound, 1, 0) OVER (one_minute ORDER BY bound) AS lower_bound,
        lag(reached, 1, 0) OVER (one_minute ORDER BY bound) AS lower_reached,
        max(reached) FILTER (isinf(bound)) OVER one_minute AS n
    FROM raised
    WINDOW one_minute AS (PARTITION BY metric, minute_start)
    QUALIFY n > 0 AND isfinite(min(bound) OVER one_minute)
)
SELECT metric, minute_start, p, if(isinf(bound), lower_bound,
    lower_bound + (bound - lower_bound) * ((p * n / 100 - lower_reached) / (reached - lower_reached))) AS estimate
FROM buckets, (VALUES (50), (90), (99)) percents(p)
WHERE 100 * reached >= p * n
QUALIFY bound = min(bound) OVER (PARTITION BY metric, minute_start, p)
