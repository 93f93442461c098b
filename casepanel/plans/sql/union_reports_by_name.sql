-- from: report_panel.sql
SELECT source_file, province_state, country_region, last_update, confirmed, deaths,
       recovered, latitude, longitude, file_modified, layout
FROM lines
