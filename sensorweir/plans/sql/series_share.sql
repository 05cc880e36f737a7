WITH latest AS (
    SELECT * FROM series_points
    WHERE metric = 'kafka_producer_message_rate'
    QUALIFY ts = max(ts) OVER (PARTITION BY target_id, series)
), slices AS (
    SELECT labels['client_id'] AS client, sum(value) AS amount, nullif(sum(sum(value)) OVER (), 0) AS total
    FROM latest
    GROUP BY client
), marked AS (
    SELECT *, coalesce(amount / total <= 0.03 AND count(*) FILTER (amount / total <= 0.03) OVER () > 1, false) AS merged
    FROM slices
)
SELECT if(merged, 'Others', client) AS slice, merged, count(*) AS members, sum(amount) AS value,
    100 * sum(amount) / max(total) AS "percent"
FROM marked
GROUP BY ALL
