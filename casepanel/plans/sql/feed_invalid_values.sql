SELECT date, country_or_region, province_or_state, 'date' AS field, date AS value FROM dashboard_feed
WHERE NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR substr(date, 1, 4) = '0000'
   OR try_strptime(date, '%Y-%m-%d') IS NULL
UNION ALL
SELECT date, country_or_region, province_or_state, 'latitude', latitude FROM dashboard_feed
WHERE NOT regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
UNION ALL
SELECT date, country_or_region, province_or_state, 'longitude', longitude FROM dashboard_feed
WHERE NOT regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
UNION ALL
SELECT date, country_or_region, province_or_state, 'daily_new_cases', daily_new_cases FROM dashboard_feed
WHERE NOT regexp_full_match(daily_new_cases, '\s*')
  AND (NOT regexp_full_match(daily_new_cases, '\s*[+-]?[0-9]+\s*')
       OR try_cast(regexp_replace(daily_new_cases, '^\s+|\s+$', '', 'g') AS BIGINT) IS NULL)
UNION ALL
SELECT date, country_or_region, province_or_state, 'running_total_cases', running_total_cases FROM dashboard_feed
WHERE NOT regexp_full_match(running_total_cases, '\s*')
  AND (NOT regexp_full_match(running_total_cases, '\s*[+-]?[0-9]+\s*')
       OR try_cast(regexp_replace(running_total_cases, '^\s+|\s+$', '', 'g') AS BIGINT) IS NULL)
UNION ALL
SELECT date, country_or_region, province_or_state, 'daily_new_deaths', daily_new_deaths FROM dashboard_feed
WHERE NOT regexp_full_match(daily_new_deaths, '\s*')
  AND (NOT regexp_full_match(daily_new_deaths, '\s*[+-]?[0-9]+\s*')
       OR try_cast(regexp_replace(daily_new_deaths, '^\s+|\s+$', '', 'g') AS BIGINT) IS NULL)
UNION ALL
SELECT date, country_or_region, province_or_state, 'running_total_deaths', running_total_deaths FROM dashboard_feed
WHERE NOT regexp_full_match(running_total_deaths, '\s*')
  AND (NOT regexp_full_match(running_total_deaths, '\s*[+-]?[0-9]+\s*')
       OR try_cast(regexp_replace(running_total_deaths, '^\s+|\s+$', '', 'g') AS BIGINT) IS NULL)
UNION ALL
SELECT date, country_or_region, province_or_state, 'country_population_2018', country_population_2018 FROM dashboard_feed
WHERE NOT regexp_full_match(country_population_2018, '\s*')
  AND (NOT regexp_full_match(country_population_2018, '\s*[+-]?[0-9]+\s*')
       OR try_cast(regexp_replace(country_population_2018, '^\s+|\s+$', '', 'g') AS BIGINT) IS NULL)
