WITH states AS (
    SELECT member_id, month_start, resource_type, resource_allocation
    FROM valid_records
    GROUP BY member_id, month_start, resource_type, resource_allocation
    QUALIFY row_number() OVER (
        PARTITION BY member_id, month_start
        ORDER BY count(*) DESC, resource_type, resource_allocation
    ) = 1
),
runs AS (
    SELECT member_id, resource_type, resource_allocation, run, min(month_start) AS valid_from,
           count(*) AS reported_months
    FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY month_start)
                - row_number() OVER (
                      PARTITION BY member_id, resource_type, resource_allocation
                      ORDER BY month_start
                  ) AS run
        FROM states
    )
    GROUP BY ALL
)
SELECT member_id, row_number() OVER in_order AS version_no, resource_type, resource_allocation,
       valid_from, lead(valid_from) OVER in_order AS valid_to, reported_months
FROM runs
WINDOW in_order AS (PARTITION BY member_id ORDER BY valid_from)
