-- from: report_panel.sql
SELECT state, country, recordDate, confirmed, deaths, recovered, filled, id
FROM panel
