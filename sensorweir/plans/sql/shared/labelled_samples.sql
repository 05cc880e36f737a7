-- Samples with only their present labels, and the label text that names their series.
SELECT target_id, metric, ts, value, map_from_entries(present) AS labels,
    coalesce(array_to_string(list_transform(present, lambda e: e.key || '=' || e.value), ','), '') AS series,
    make_timestamptz(epoch_us(ts) // 60000000 * 60000000) AS minute_start
FROM (
    SELECT *, list_sort(list_filter(coalesce(map_entries(labels), []), lambda e: e.value <> '')) AS present
    FROM metric_samples
)
