-- Assumes valid patterns.
WITH matches AS (
    SELECT rule_order, rule_order = min(rule_order) OVER (PARTITION BY agent, bean) AS wins
    FROM (SELECT DISTINCT agent, bean FROM bean_samples)
    JOIN rename_rules USING (agent)
    WHERE regexp_full_match(bean, bean_pattern)
)
SELECT rule_order, agent, count(wins) AS matched_beans, count(*) FILTER (wins) AS won_beans,
    CASE WHEN matched_beans = 0 THEN 'unused' WHEN won_beans = 0 THEN 'shadowed' ELSE 'active' END AS status
FROM rename_rules
LEFT JOIN matches USING (rule_order)
GROUP BY rule_order, agent
