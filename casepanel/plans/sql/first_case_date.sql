-- from: report_panel.sql
SELECT state, country,
       min(recordDate) FILTER (WHERE confirmed > 0) AS first_date,
       arg_min(confirmed, recordDate) FILTER (WHERE confirmed > 0) AS first_confirmed,
       max(recordDate) AS latest_date,
       arg_max(confirmed, recordDate) AS latest_confirmed,
       arg_max(deaths, recordDate) AS latest_deaths
FROM deltas
GROUP BY state, country
