-- from: report_panel.sql
SELECT d.state, d.country, d.recordDate, d.confirmed, d.deaths, d.recovered, d.newConfirmed,
       r.last_reported, r.last_reported_confirmed::INTEGER AS last_reported_confirmed
FROM deltas d
JOIN (
    SELECT state, country, max(recordDate) AS last_reported,
           arg_max(confirmed, recordDate) AS last_reported_confirmed
    FROM sums GROUP BY state, country
) r ON r.state = d.state AND r.country = d.country
WHERE d.recordDate = (SELECT max(recordDate) FROM dates)
