-- from: report_panel.sql
SELECT source_file, province_state, country_region,
       coalesce(latitude, -1.0) AS latitude, coalesce(longitude, -1.0) AS longitude
FROM lines
