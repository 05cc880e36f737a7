WITH pairs AS (
    SELECT DISTINCT target_id, metric, series, unnest(map_keys(labels)) AS label, unnest(map_values(labels)) AS text
    FROM labelled_samples
)
SELECT metric, label, sum(holders)::BIGINT AS series_count, count(*) AS value_count,
    first(text ORDER BY holders DESC, text) AS top_value, max(holders) AS top_series
FROM (SELECT metric, label, text, count(*) AS holders FROM pairs GROUP BY ALL)
GROUP BY ALL
