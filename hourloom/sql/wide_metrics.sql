-- A column per reported month and metric, null where an identity did not report.
PIVOT (
    SELECT @identity, @column_prefix(month_start) || '_' || metric AS header, amount
    FROM (UNPIVOT year_records ON @metrics INTO NAME metric VALUE amount)
) ON header USING sum(amount)
