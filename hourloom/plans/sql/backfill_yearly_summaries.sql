SELECT * EXCLUDE (month_start) FROM yearly_summaries
