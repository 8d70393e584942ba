SELECT coalesce(first_team, '') AS team, month_start, count(*) AS present_days,
       count(entries) AS reported_days,
       count(*) FILTER (first_sent < work_date + INTERVAL 3 DAY) AS on_time_days,
       reported_days / present_days AS reported_share,
       on_time_days / present_days AS on_time_share
FROM present_dates
LEFT JOIN member_teams USING (member_id)
LEFT JOIN (
    SELECT member_id, work_date, count(*) AS entries,
           make_timestamp(epoch_us(min(submitted_at))) AS first_sent
    FROM valid_records
    GROUP BY ALL
) USING (member_id, work_date)
GROUP BY team, month_start
