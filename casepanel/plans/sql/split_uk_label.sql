-- from: report_panel.sql
SELECT DISTINCT country_region,
       CASE WHEN country_region = 'UK' THEN 'United Kingdom' ELSE country_region END AS country,
       CASE WHEN country_region = 'UK' THEN 'UK' ELSE '' END AS region
FROM lines
WHERE country_region IS NOT NULL
