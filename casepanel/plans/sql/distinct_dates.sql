-- from: report_panel.sql
SELECT recordDate, count(*)::BIGINT AS lines,
       count(DISTINCT {'state': state, 'country': country})::BIGINT AS locations,
       count(DISTINCT source_file)::BIGINT AS files
FROM kept
GROUP BY recordDate
