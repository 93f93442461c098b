-- from: report_panel.sql
SELECT country, recordDate,
       sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths,
       sum(recovered)::BIGINT AS recovered, sum(newConfirmed)::BIGINT AS newConfirmed,
       sum(newDeaths)::BIGINT AS newDeaths, sum(newRecovered)::BIGINT AS newRecovered,
       count(*)::BIGINT AS locations
FROM deltas
GROUP BY country, recordDate
