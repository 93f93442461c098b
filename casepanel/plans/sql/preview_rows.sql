-- from: report_panel.sql
SELECT row_number() OVER (ORDER BY recordDate, state, country, confirmed, deaths, recovered)::INTEGER AS position,
       recordDate, state, country, confirmed, deaths, recovered
FROM (
    SELECT recordDate, state, country, coalesce(confirmed, 0)::BIGINT AS confirmed,
           coalesce(deaths, 0)::BIGINT AS deaths, coalesce(recovered, 0)::BIGINT AS recovered
    FROM kept
) c
QUALIFY position <= 5
