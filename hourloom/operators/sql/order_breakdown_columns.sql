SELECT * FROM legacy_breakdown
