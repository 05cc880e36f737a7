WITH offered AS (
    SELECT p.target_id, metric, ts, value, list_filter(
        list_concat([{'key': 'job', 'value': job}, {'key': 'instance', 'value': instance}],
            map_entries(t.labels), map_entries(p.labels)),
        lambda e: e.value <> '') AS pairs,
        list_transform(pairs, lambda e: e.key) AS label_names
    FROM series_points p
    LEFT JOIN scrape_targets t USING (target_id)
), winners AS (
    SELECT *, list_sort(list_filter(pairs, lambda e, i: list_position(label_names, e.key) = i)) AS kept FROM offered
)
SELECT target_id, metric,
    coalesce(array_to_string(list_transform(kept, lambda e: e.key || '=' || e.value), ','), '') AS labels, ts, value
FROM winners
