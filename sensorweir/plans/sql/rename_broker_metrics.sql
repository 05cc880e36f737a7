-- Assumes valid patterns, and templates that name only groups that exist.
WITH winners AS (
    SELECT *, '^(?:' || bean_pattern || ')$' AS regex
    FROM (SELECT DISTINCT agent, bean FROM bean_samples)
    JOIN rename_rules USING (agent)
    WHERE regexp_full_match(bean, bean_pattern)
    QUALIFY rule_order = min(rule_order) OVER (PARTITION BY agent, bean)
), filled AS (
    SELECT *,
        coalesce(regexp_replace(bean, regex, replace(name_template, '$', '\')), bean) AS raw_name,
        list_sort(list_transform(map_entries(label_templates),
            lambda e: [lower(e.key), regexp_replace(bean, regex, replace(e.value, '$', '\'))])) AS pairs
    FROM winners
)
SELECT target_id, bean, lower(regexp_replace(raw_name, '[^A-Za-z0-9]+', '_', 'g')) AS metric,
    coalesce(array_to_string([p[1] || '=' || p[2] FOR p IN pairs IF p[2] <> ''], ','), '') AS labels,
    coalesce(metric_type, 'UNTYPED') AS metric_type, ts, value
FROM bean_samples
JOIN filled USING (agent, bean)
WHERE isfinite(value)
