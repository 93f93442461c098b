-- from: report_panel.sql
SELECT state, country, recordDate, confirmed, deaths, recovered,
       newConfirmed, newDeaths, newRecovered, filled, after_gap
FROM deltas
WHERE newConfirmed < 0 OR newDeaths < 0 OR newRecovered < 0
