SELECT landed_table, date_text, hour_text, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes < 1048576) AS small_files,
    greatest(ceil(total_bytes / 134217728), 1)::BIGINT AS wanted_files,
    files > wanted_files AS needs_compaction
FROM data_files
GROUP BY landed_table, date_text, hour_text
