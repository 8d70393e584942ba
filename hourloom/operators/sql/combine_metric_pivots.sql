SELECT * FROM wide_metrics
