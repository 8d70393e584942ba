SELECT * FROM legacy_months
