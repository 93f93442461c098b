-- from: report_panel.sql
SELECT DISTINCT province_state, country_region, state, country, county,
       CASE WHEN rule = 4 THEN 'no_country'
            WHEN rule = 5 AND token IS NULL THEN 'bad_locality' END AS reason
FROM located
