-- from: report_panel.sql
SELECT recordDate,
       sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths,
       sum(recovered)::BIGINT AS recovered, sum(newConfirmed)::BIGINT AS newConfirmed,
       sum(newDeaths)::BIGINT AS newDeaths, sum(newRecovered)::BIGINT AS newRecovered,
       count_if(NOT filled)::BIGINT AS reporting
FROM deltas
GROUP BY recordDate
