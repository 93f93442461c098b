-- from: report_panel.sql
SELECT id, recordDate, state, country, confirmed AS totalConfirmed, newConfirmed,
       deaths AS totalDeaths, newDeaths, recovered AS totalRecovered, newRecovered
FROM deltas
