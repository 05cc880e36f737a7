SELECT metric, minute_start, labels['le'] AS le, try_cast(labels['le'] AS DOUBLE) AS bound, sum(increase) AS total
FROM series_increases
WHERE ends_with(metric, '_bucket') AND regexp_full_match(labels['le'], '\d+(\.\d+)?|\+Inf')
GROUP BY ALL
