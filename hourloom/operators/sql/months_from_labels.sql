SELECT member_id, header, cell,
       try_strptime(
           regexp_extract(regexp_replace(header, '[ -]+', '_', 'g'), '^([^_]+_\d{4})(_|$)', 1),
           '%B_%Y'
       )::DATE AS month_start
FROM legacy_breakdown UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS(* EXCLUDE (member_id))))
