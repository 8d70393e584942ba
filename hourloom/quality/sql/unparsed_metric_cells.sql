SELECT metric, cell_text, count(*) AS cells,
       count(DISTINCT nullif(@trimmed(member_id), '')) AS members
FROM (UNPIVOT report_raw ON @metrics INTO NAME metric VALUE cell_text)
WHERE @trimmed(cell_text) <> '' AND @number(cell_text) IS NULL
GROUP BY ALL
