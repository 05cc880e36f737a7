WITH matched AS (
    SELECT *, 'kpython' AS impl, regexp_extract(line_text,
        '^(.{23}) - ()Sent (\d{1,18}) messages in (\d+\.\d+)s \((\d+\.\d+) msg/sec\), errors=(\d{1,18}), dropped=(\d{1,18}), avg_delay=(\d+\.\d+)s$',
        ['clock', 'client', 'sent', 'seconds', 'rate', 'errors', 'dropped', 'delay']) AS part
    FROM producer_logs
    UNION ALL
    SELECT *, 'ckafka', regexp_extract(line_text,
        '^(.{23}) - \[([^\]]+)\] (\d{1,18}) msgs / (\d+\.\d+)s  rate=(\d+\.\d+)/s  errors=(\d{1,18})  dropped=(\d{1,18})  avg_delay=(\d+\.\d+)s$',
        ['clock', 'client', 'sent', 'seconds', 'rate', 'errors', 'dropped', 'delay'])
    FROM producer_logs
)
SELECT run_id, file_name, line_no, impl, nullif(part.client, '') AS client_id,
    timezone('UTC', try_strptime(part.clock, '%Y-%m-%d %H:%M:%S,%g')) AS logged_at,
    part.sent::BIGINT AS msg_count, part.seconds::DOUBLE AS seconds, part.rate::DOUBLE AS rate,
    part.errors::BIGINT AS error_count, part.dropped::BIGINT AS dropped_count, part.delay::DOUBLE AS avg_delay
FROM matched
WHERE logged_at IS NOT NULL
