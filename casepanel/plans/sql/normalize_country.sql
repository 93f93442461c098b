-- from: report_panel.sql
SELECT DISTINCT country_region, coalesce(ca.canonical, country_region) AS country,
       ca.canonical IS NOT NULL AS is_alias
FROM lines
LEFT JOIN country_alias ca ON ca.alias = lines.country_region
WHERE country_region IS NOT NULL
