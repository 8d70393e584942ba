SELECT @identity, coalesce(COLUMNS('_2026_'), 0) FROM wide_metrics
