-- from: report_panel.sql
SELECT state, country, min(recordDate) AS first_date, max(recordDate) AS last_date,
       count(*)::BIGINT AS report_dates, sum(lines)::BIGINT AS lines
FROM sums
GROUP BY state, country
