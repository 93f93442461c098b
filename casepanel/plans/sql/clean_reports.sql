-- from: report_panel.sql
SELECT recordDate, state, country,
       coalesce(confirmed, 0)::BIGINT AS confirmed,
       coalesce(deaths, 0)::BIGINT AS deaths,
       coalesce(recovered, 0)::BIGINT AS recovered
FROM kept
