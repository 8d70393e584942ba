SELECT @identity, coalesce(COLUMNS('_2026_'), 0)
FROM (
    PIVOT (
        SELECT @identity, @column_prefix(month_start) || '_' || measure AS header, amount
        FROM (UNPIVOT year_records ON @hour_measures INTO NAME measure VALUE amount)
    ) ON header USING sum(amount)
)
