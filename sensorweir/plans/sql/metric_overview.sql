WITH scraped AS (
    SELECT DISTINCT metric, minute_start, CASE
        WHEN string_split(metric, '_')[-1] = 'up' THEN 'status'
        WHEN string_split(metric, '_')[-1] IN ('count', 'total') THEN 'rate'
        WHEN ends_with(metric, '_sum') THEN 'mean'
        WHEN ends_with(metric, '_bucket') THEN 'median'
        ELSE 'average'
    END AS kind
    FROM labelled_samples
), grown AS (
    SELECT metric, minute_start, sum(increase) AS total FROM series_increases GROUP BY ALL
), curves(metric, minute_start, kind, value) AS (
    SELECT metric, minute_start, 'status', min(value) FROM labelled_samples WHERE isfinite(value) GROUP BY metric, minute_start
    UNION ALL
    SELECT metric, minute_start, 'rate', total / 60 FROM grown
    UNION ALL
    SELECT s.metric, s.minute_start, 'mean', s.total / nullif(c.total, 0)
    FROM grown s
    JOIN grown c ON c.metric = regexp_replace(s.metric, '_sum$', '_count') AND c.minute_start = s.minute_start
    UNION ALL
    SELECT metric, minute_start, 'median', estimate FROM bucket_percentiles WHERE p = 50
    UNION ALL
    SELECT metric, minute_start, 'average', avg(mean)
    FROM (SELECT target_id, metric, series, minute_start, avg(value) AS mean FROM series_points GROUP BY ALL)
    GROUP BY metric, minute_start
)
SELECT metric, kind, minute_start, value
FROM scraped
LEFT JOIN curves USING (metric, minute_start, kind)
