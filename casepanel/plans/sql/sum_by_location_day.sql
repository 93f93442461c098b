-- from: report_panel.sql
SELECT state, country, recordDate, confirmed, deaths, recovered, lines
FROM sums
