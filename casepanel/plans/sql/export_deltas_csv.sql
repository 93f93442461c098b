-- from: report_panel.sql
SELECT state, country, recordDate, confirmed AS totalConfirmed, deaths AS totalDeaths,
       recovered AS totalRecovered, id, newConfirmed, newDeaths, newRecovered
FROM deltas
