-- from: report_panel.sql
SELECT source_file, province_state, country_region, last_update, confirmed, deaths,
       recovered, latitude, longitude, count(*)::BIGINT AS copies
FROM lines
GROUP BY source_file, province_state, country_region, last_update, confirmed, deaths,
         recovered, latitude, longitude
HAVING count(*) >= 2
