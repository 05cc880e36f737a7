SELECT target_id, metric, series, step_ts, sample_ts, value FROM series_steps
