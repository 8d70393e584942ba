SELECT * FROM legacy_months WHERE effective_work_hour <> 0 OR active_days <> 0
