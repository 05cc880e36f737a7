SELECT regexp_replace(metric, '_(sum|count)$', '') AS base, target_id, minute_start,
    sum(increase) FILTER (ends_with(metric, '_sum')) AS sum_increase,
    sum(increase) FILTER (ends_with(metric, '_count')) AS count_increase,
    sum_increase / nullif(count_increase, 0) AS mean
FROM series_increases
GROUP BY base, target_id, minute_start
HAVING sum_increase IS NOT NULL
