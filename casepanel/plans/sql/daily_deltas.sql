-- from: report_panel.sql
SELECT state, country, recordDate, confirmed, deaths, recovered, id,
       newConfirmed, newDeaths, newRecovered
FROM deltas
