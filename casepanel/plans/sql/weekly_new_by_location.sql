-- from: report_panel.sql
SELECT state, country, week_start,
       sum(newConfirmed)::BIGINT AS new_confirmed, sum(newDeaths)::BIGINT AS new_deaths,
       sum(newRecovered)::BIGINT AS new_recovered,
       arg_max(confirmed, recordDate) AS end_confirmed,
       count(*)::INTEGER AS report_dates
FROM (SELECT *, recordDate - dayofweek(recordDate)::INTEGER AS week_start FROM deltas) w
GROUP BY state, country, week_start
