-- from: report_panel.sql
SELECT DISTINCT last_update, ts, last_update IS NULL OR ts IS NOT NULL AS ok
FROM (
    SELECT last_update,
        CASE WHEN last_update IS NULL THEN TIMESTAMP '2022-01-01 00:00:00'
             WHEN regexp_full_match(last_update, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{1,2}')
                 THEN try_strptime(regexp_replace(last_update, '/([0-9]{2}) ', '/20\1 '), '%m/%d/%Y %H:%M')
             WHEN regexp_full_match(last_update, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
                 THEN try_strptime(last_update, '%m/%d/%Y %H:%M')
             WHEN regexp_full_match(last_update, '([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?')
                 THEN try_cast(replace(regexp_extract(last_update, '^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)', 1), 'T', ' ') AS TIMESTAMP)
        END AS ts
    FROM lines
) t
