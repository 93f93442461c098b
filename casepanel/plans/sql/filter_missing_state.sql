-- from: report_panel.sql
SELECT source_file, province_state, country_region,
       coalesce(ca.canonical, country_region) AS Country, confirmed, deaths, recovered
FROM lines
LEFT JOIN country_alias ca ON ca.alias = lines.country_region
WHERE province_state IS NULL
