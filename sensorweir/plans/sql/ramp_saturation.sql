WITH paced AS (
    SELECT p.run_id, gap_us, coalesce(rate, 5) AS rate
    FROM send_pauses p
    LEFT JOIN setting_periods s ON s.run_id = p.run_id AND ts >= valid_from AND ts < coalesce(valid_to, 'infinity')
)
SELECT run_id, rate, count(*) AS gaps, count(*) / (sum(gap_us) / 1e6) AS achieved_rate,
    achieved_rate < 0.8 * rate AS saturated
FROM paced
WHERE rate > 0
GROUP BY run_id, rate
HAVING count(*) >= 50
