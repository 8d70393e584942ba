SELECT * FROM typed_months
