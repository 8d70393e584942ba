SELECT *, @label(month_start) AS month_label FROM typed_months
