SELECT @identity, COLUMNS('_effective_work_hour$') FROM wide_metrics
