SELECT * FROM wide_pairs ORDER BY @identity, joining_date
