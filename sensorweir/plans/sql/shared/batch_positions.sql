SELECT "checkpoint", batch_id, "committed", batch_ts, topic,
    unnest(map_keys(of_topic))::INTEGER AS msg_partition,
    unnest(map_values(of_topic)) AS next_offset
FROM (SELECT *, unnest(map_keys(offsets)) AS topic, unnest(map_values(offsets)) AS of_topic FROM batch_files)
