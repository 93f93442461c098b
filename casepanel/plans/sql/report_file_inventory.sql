-- from: report_panel.sql
SELECT source_file, any_value(layout) AS layout, any_value(recordDate) AS recordDate,
       count(*)::BIGINT AS lines,
       (count(*) - count(DISTINCT {'p': province_state, 'c': country_region, 'u': last_update,
                                  'a': confirmed, 'b': deaths, 'r': recovered, 'la': latitude,
                                  'lo': longitude, 'm': file_modified}))::BIGINT AS repeated_lines,
       count_if(reason IS NOT NULL)::BIGINT AS rejected_lines,
       count(DISTINCT {'state': state, 'country': country}) FILTER (WHERE reason IS NULL)::BIGINT AS locations,
       max(file_modified) AS file_modified,
       date_diff('day', any_value(recordDate), max(file_modified)::DATE)::INTEGER AS days_late
FROM located
GROUP BY source_file
