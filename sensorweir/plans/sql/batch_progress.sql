WITH steps AS (
    SELECT "checkpoint", batch_id, batch_ts, lag(batch_id) OVER history AS previous_id,
        (epoch_us(batch_ts) - epoch_us(lag(batch_ts) OVER history)) / 1e6 AS waited
    FROM batch_files
    WHERE batch_ts IS NOT NULL
    WINDOW history AS (PARTITION BY "checkpoint" ORDER BY batch_id)
    QUALIFY previous_id IS NOT NULL
), measured AS (
    SELECT s.*, (epoch_us(f.modified_at) - epoch_us(batch_ts)) / 1e6 AS duration_seconds, (
        SELECT coalesce(sum(greatest(own.next_offset - earlier.next_offset, 0)), 0)::BIGINT
        FROM batch_positions own
        JOIN batch_positions earlier USING ("checkpoint", topic, msg_partition)
        WHERE own."checkpoint" = s."checkpoint" AND own.batch_id = s.batch_id AND earlier.batch_id = previous_id
    ) AS offsets
    FROM steps s
    LEFT JOIN checkpoint_files f ON f.file_path = "checkpoint" || '/commits/' || batch_id
)
SELECT "checkpoint", batch_id, batch_ts, offsets, if(waited > 0, offsets / waited, NULL) AS input_rate,
    duration_seconds, if(duration_seconds > 0, offsets / duration_seconds, NULL) AS processing_rate
FROM measured
