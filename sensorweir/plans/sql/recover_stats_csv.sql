WITH bodies AS (
    SELECT DISTINCT run_id, file_name, line_no, regexp_extract(line_text,
        '^elapsed_seconds,rate,msg_count,error_count,dropped_count,avg_delay(((\d+\.\d\d,){2}(\d{1,18},){3}\d+\.\d{4})*)', 1) AS body
    FROM producer_logs
    WHERE ends_with(file_name, '.csv')
), records AS (
    SELECT *, generate_subscripts(texts, 1)::INTEGER AS record_no, string_split(unnest(texts), ',') AS field
    FROM (SELECT *, regexp_extract_all(body, '([^,]+,){5}\d+\.\d{4}') AS texts FROM bodies)
)
SELECT run_id, file_name, line_no, record_no,
    field[1]::DOUBLE AS elapsed_seconds, field[2]::DOUBLE AS rate, field[3]::BIGINT AS msg_count,
    field[4]::BIGINT AS error_count, field[5]::BIGINT AS dropped_count, field[6]::DOUBLE AS avg_delay
FROM records
