-- from: report_panel.sql
SELECT country, month_start,
       sum(newConfirmed)::BIGINT AS new_confirmed, sum(newDeaths)::BIGINT AS new_deaths,
       sum(newRecovered)::BIGINT AS new_recovered,
       arg_max(confirmed, recordDate)::BIGINT AS end_confirmed,
       arg_max(deaths, recordDate)::BIGINT AS end_deaths
FROM (
    SELECT country, recordDate, date_trunc('month', recordDate)::DATE AS month_start,
           sum(confirmed) AS confirmed, sum(deaths) AS deaths, sum(newConfirmed) AS newConfirmed,
           sum(newDeaths) AS newDeaths, sum(newRecovered) AS newRecovered
    FROM deltas
    GROUP BY country, recordDate
) c
GROUP BY country, month_start
