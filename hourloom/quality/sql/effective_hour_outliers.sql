WITH centred AS (
    SELECT entry_id, member_id, month_start, resource_type, resource_allocation, effective_hours,
           median(effective_hours) OVER (PARTITION BY resource_type, resource_allocation)
               AS peer_median
    FROM year_records
    WHERE typed_hours IS NOT NULL
),
spread AS (
    SELECT *, median(abs(effective_hours - peer_median))
                  OVER (PARTITION BY resource_type, resource_allocation) AS peer_mad
    FROM centred
)
SELECT *, 0.6745 * (effective_hours - peer_median) / peer_mad AS score
FROM spread
WHERE peer_mad > 0 AND abs(score) > 3.5
