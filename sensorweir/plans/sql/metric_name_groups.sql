SELECT side, coalesce(nullif(piece, ''), '<none>') AS token, count(*) AS metrics
FROM (
    SELECT unnest(['prefix', 'suffix']) AS side,
        unnest([regexp_extract(metric, '^[A-Za-z0-9]*'), regexp_extract(metric, '[A-Za-z0-9]*$')]) AS piece
    FROM (SELECT DISTINCT metric FROM metric_samples)
)
GROUP BY ALL
