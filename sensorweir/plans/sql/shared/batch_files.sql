-- Batch files. The time and the offsets are null unless the file is readable.
WITH files AS (
    SELECT modified_at, string_split(file_text, chr(10)) AS lines,
        regexp_extract(file_path, '^(.+)/offsets/(0|[1-9]\d{0,17})$', ['folder', 'id']) AS path
    FROM checkpoint_files
    WHERE path['id'] <> ''
), checked AS (
    SELECT *,
        if(json_valid(lines[2]), lines[2], '{}') AS header,
        lines[1] = 'v1'
            AND json_type(header, '$.batchTimestampMs') IN ('BIGINT', 'UBIGINT')
            AND json_valid(lines[3])
            AND regexp_full_match(replace(lines[3], ' ', ''), '\{("[^"]*":\{("\d+":-?\d+,?)*\},?)*\}') AS readable
    FROM files
)
SELECT path.folder AS "checkpoint", path.id::BIGINT AS batch_id, modified_at,
    path.folder || '/commits/' || path.id IN (SELECT file_path FROM checkpoint_files) AS "committed",
    CASE WHEN readable THEN make_timestamptz((header ->> '$.batchTimestampMs')::BIGINT * 1000) END AS batch_ts,
    CASE WHEN readable THEN lines[3]::JSON::MAP(VARCHAR, MAP(VARCHAR, BIGINT)) END AS offsets
FROM checked
