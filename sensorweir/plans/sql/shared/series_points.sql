SELECT target_id, metric, series, ts, minute_start, any_value(labels) AS labels, max(value) AS value
FROM labelled_samples
WHERE isfinite(value)
GROUP BY ALL
