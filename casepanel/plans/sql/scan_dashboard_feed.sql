SELECT coalesce(date, '') AS date, coalesce(country_or_region, '') AS country_or_region,
       coalesce(province_or_state, '') AS province_or_state, coalesce(latitude, '') AS latitude,
       coalesce(longitude, '') AS longitude, coalesce(daily_new_cases, '') AS daily_new_cases,
       coalesce(running_total_cases, '') AS running_total_cases,
       coalesce(daily_new_deaths, '') AS daily_new_deaths,
       coalesce(running_total_deaths, '') AS running_total_deaths,
       coalesce(country_population_2018, '') AS country_population_2018
FROM dashboard_feed
