SELECT * FROM wide_pairs
