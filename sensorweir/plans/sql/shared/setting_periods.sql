WITH edits AS (
    SELECT *,
        try_cast(regexp_extract(rate_text, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS new_rate,
        try_cast(regexp_extract(producers_text, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS new_threads
    FROM setting_changes
)
SELECT change_id, run_id, valid_from,
    lead(valid_from) OVER history AS valid_to,
    greatest(coalesce(last_value(if(isfinite(new_rate), new_rate, NULL) IGNORE NULLS) OVER history, 5), 0) AS rate,
    greatest(coalesce(last_value(new_threads IGNORE NULLS) OVER history, 2), 0) AS threads
FROM edits
WINDOW history AS (PARTITION BY run_id ORDER BY valid_from, change_id)
