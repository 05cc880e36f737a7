SELECT landed_table,
    row_number() OVER (PARTITION BY landed_table ORDER BY modified_at DESC, file_path)::INTEGER AS recency,
    file_path, size_bytes, modified_at
FROM data_files
QUALIFY recency <= 2
