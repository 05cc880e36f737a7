SELECT "checkpoint",
    row_number() OVER (PARTITION BY "checkpoint" ORDER BY modified_at DESC, batch_id DESC)::INTEGER AS recency,
    batch_id, modified_at, "committed", batch_ts,
    CASE WHEN batch_ts IS NOT NULL THEN coalesce(total, 0)::BIGINT END AS offset_total
FROM batch_files
LEFT JOIN (SELECT "checkpoint", batch_id, sum(next_offset) AS total FROM batch_positions GROUP BY ALL)
    USING ("checkpoint", batch_id)
QUALIFY recency <= 2
