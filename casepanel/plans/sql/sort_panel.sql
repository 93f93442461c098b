-- from: report_panel.sql
SELECT row_number() OVER (ORDER BY country, state, recordDate DESC)::BIGINT AS position,
       state, country, recordDate, confirmed, deaths, recovered, id, newConfirmed, newDeaths, newRecovered
FROM deltas
