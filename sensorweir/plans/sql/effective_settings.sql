SELECT change_id, run_id, valid_from, valid_to, rate, threads FROM setting_periods
