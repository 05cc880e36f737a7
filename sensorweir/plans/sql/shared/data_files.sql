SELECT file_path, size_bytes, modified_at, path.*
FROM (
    SELECT *, regexp_extract(file_path, '^(.+)/date=([^/]+)/hour=([^/]+)/[^/._][^/]*$',
        ['landed_table', 'date_text', 'hour_text']) AS path
    FROM store_objects
)
WHERE path.landed_table <> ''
