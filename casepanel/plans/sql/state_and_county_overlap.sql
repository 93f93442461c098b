-- from: report_panel.sql
SELECT state, country, recordDate,
       count_if(rule = 6)::BIGINT AS state_lines, count_if(rule = 5)::BIGINT AS county_lines,
       coalesce(sum(coalesce(confirmed, 0)) FILTER (WHERE rule = 6), 0)::BIGINT AS state_confirmed,
       coalesce(sum(coalesce(confirmed, 0)) FILTER (WHERE rule = 5), 0)::BIGINT AS county_confirmed
FROM kept
WHERE rule IN (5, 6)
GROUP BY state, country, recordDate
HAVING count_if(rule = 6) > 0 AND count_if(rule = 5) > 0
