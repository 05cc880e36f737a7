SELECT target_id, job, instance, nullif(labels['impl'], '') AS impl, nullif(labels['site'], '') AS site
FROM scrape_targets
