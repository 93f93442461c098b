-- The dashboard feed typed as the page types it: real yyyy-MM-dd dates, month and
-- Sunday-week buckets, leading decimal numbers for coordinates (0 if none), and counts
-- where blank means 0 and anything but an integer means null.
WITH typed_base AS (
    SELECT
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(date, 1, 4) <> '0000'
             THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date,
        country_or_region AS countryOrRegion,
        province_or_state AS provinceOrState,
        coalesce(try_cast(nullif(regexp_extract(latitude, '^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE),
                 CASE WHEN regexp_extract(latitude, '^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)', 1) = '' THEN 0.0 END) AS latitude,
        coalesce(try_cast(nullif(regexp_extract(longitude, '^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE),
                 CASE WHEN regexp_extract(longitude, '^\s*([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)', 1) = '' THEN 0.0 END) AS longitude,
        CASE WHEN regexp_full_match(daily_new_cases, '\s*') THEN 0::BIGINT
             WHEN regexp_full_match(daily_new_cases, '\s*[+-]?[0-9]+\s*') THEN try_cast(regexp_replace(daily_new_cases, '^\s+|\s+$', '', 'g') AS BIGINT)
        END AS newCases,
        CASE WHEN regexp_full_match(running_total_cases, '\s*') THEN 0::BIGINT
             WHEN regexp_full_match(running_total_cases, '\s*[+-]?[0-9]+\s*') THEN try_cast(regexp_replace(running_total_cases, '^\s+|\s+$', '', 'g') AS BIGINT)
        END AS totalCases,
        CASE WHEN regexp_full_match(daily_new_deaths, '\s*') THEN 0::BIGINT
             WHEN regexp_full_match(daily_new_deaths, '\s*[+-]?[0-9]+\s*') THEN try_cast(regexp_replace(daily_new_deaths, '^\s+|\s+$', '', 'g') AS BIGINT)
        END AS newDeaths,
        CASE WHEN regexp_full_match(running_total_deaths, '\s*') THEN 0::BIGINT
             WHEN regexp_full_match(running_total_deaths, '\s*[+-]?[0-9]+\s*') THEN try_cast(regexp_replace(running_total_deaths, '^\s+|\s+$', '', 'g') AS BIGINT)
        END AS totalDeaths,
        CASE WHEN regexp_full_match(country_population_2018, '\s*') THEN 0::BIGINT
             WHEN regexp_full_match(country_population_2018, '\s*[+-]?[0-9]+\s*') THEN try_cast(regexp_replace(country_population_2018, '^\s+|\s+$', '', 'g') AS BIGINT)
        END AS population
    FROM dashboard_feed
),
typed AS (
    SELECT date, date_trunc('month', date)::DATE AS month,
           (date - dayofweek(date)::INTEGER)::DATE AS week,
           countryOrRegion, provinceOrState, latitude, longitude,
           newCases, totalCases, newDeaths, totalDeaths, population
    FROM typed_base
)
