-- from: report_panel.sql
SELECT * FROM (
    SELECT source_file, any_value(recordDate) AS recordDate, max(file_modified) AS file_modified,
           date_diff('day', any_value(recordDate), max(file_modified)::DATE)::INTEGER AS days_late,
           count(*)::BIGINT AS lines,
           count(DISTINCT {'state': state, 'country': country}) FILTER (WHERE reason IS NULL)::BIGINT AS locations
    FROM located
    GROUP BY source_file
) f
WHERE recordDate IS NOT NULL AND days_late > 2
