-- from: report_panel.sql
SELECT county, state, country, count(DISTINCT province_state)::BIGINT AS raw_labels,
       count(*)::BIGINT AS lines, min(recordDate) AS first_date, max(recordDate) AS last_date
FROM kept
WHERE rule = 5
GROUP BY county, state, country
