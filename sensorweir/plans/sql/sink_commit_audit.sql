WITH log_lines AS (
    SELECT unnest(string_split(file_text, chr(10))) AS line
    FROM store_objects
    WHERE regexp_full_match(file_path, '.+/_spark_metadata/\d+(\.compact)?')
), logged AS (
    SELECT (entry ->> '$.path')[7:] AS file_path, max((entry ->> '$.size')::BIGINT) AS logged_bytes
    FROM (SELECT if(json_valid(line), line, '{}') AS entry FROM log_lines)
    WHERE (entry ->> '$.action') = 'add'
        AND json_type(entry, '$.size') IN ('BIGINT', 'UBIGINT')
        AND starts_with(entry ->> '$.path', 's3a://')
    GROUP BY ALL
)
SELECT file_path,
    CASE WHEN logged_bytes IS NULL THEN 'orphan' WHEN size_bytes IS NULL THEN 'missing' ELSE 'size_mismatch' END AS problem,
    size_bytes AS stored_bytes, logged_bytes
FROM data_files
FULL JOIN logged USING (file_path)
WHERE size_bytes IS DISTINCT FROM logged_bytes
