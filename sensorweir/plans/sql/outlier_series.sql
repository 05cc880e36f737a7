WITH cuts AS (
    SELECT target_id, series, labels['topic'] AS topic, step_ts, value,
        value - lag(value) OVER (PARTITION BY labels['topic'], step_ts ORDER BY value) > 3 AS is_cut
    FROM series_steps
    WHERE metric = 'kafka_producer_message_rate'
), grouped AS (
    SELECT *, count(*) FILTER (is_cut) OVER (PARTITION BY topic, step_ts ORDER BY value) AS band FROM cuts
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY topic, step_ts, band) AS size FROM grouped
), judged AS (
    SELECT *, count(*) OVER peers >= 3 AND band <> first_value(band) OVER (peers ORDER BY size DESC, band) AS outlying
    FROM sized
    WINDOW peers AS (PARTITION BY topic, step_ts)
), stretches AS (
    SELECT *, epoch_us(step_ts) // 10000000
        - row_number() OVER (PARTITION BY target_id, series, outlying ORDER BY step_ts) AS stretch
    FROM judged
)
SELECT target_id, series, topic, count(*) FILTER (outlying) AS outlying_steps,
    count(DISTINCT stretch) FILTER (outlying) AS intervals,
    rank() OVER (PARTITION BY topic ORDER BY intervals DESC)::INTEGER AS outlier_rank
FROM stretches
GROUP BY target_id, series, topic
