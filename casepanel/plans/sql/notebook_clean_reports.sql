-- from: report_panel.sql
SELECT CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '^(.*)[.][^.]*$', 1)
            ELSE file_name END AS UpdatedDate,
       coalesce(ca.canonical, country_region) AS Country,
       coalesce(replace(string_split(province_state, ',')[2], ' (From Diamond Princess)', ''),
                province_state, coalesce(ca.canonical, country_region)) AS NewState,
       last_update AS LastUpdateTimestamp,
       confirmed AS Confirmed, deaths AS Deaths, recovered AS Recovered
FROM parsed
LEFT JOIN country_alias ca ON ca.alias = parsed.country_region
