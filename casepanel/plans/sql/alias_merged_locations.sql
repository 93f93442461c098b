-- from: report_panel.sql
SELECT l.state, l.country, l.spellings, l.lines, coalesce(s.dates_with_several, 0)::BIGINT AS dates_with_several
FROM (
    SELECT state, country, list_sort(list(DISTINCT country_region)) AS spellings, count(*)::BIGINT AS lines
    FROM kept GROUP BY state, country
) l
LEFT JOIN (
    SELECT state, country, count(*) AS dates_with_several
    FROM (SELECT state, country, recordDate FROM kept
          GROUP BY state, country, recordDate HAVING count(DISTINCT country_region) >= 2) d
    GROUP BY state, country
) s ON s.state = l.state AND s.country = l.country
WHERE len(l.spellings) >= 2
