-- from: report_panel.sql
SELECT province_state, country_region, last_update, confirmed, deaths, recovered,
       latitude, longitude, source_file, recordDate
FROM parsed
