-- from: report_panel.sql
SELECT DISTINCT source_file, recordDate
FROM parsed
