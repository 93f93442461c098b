-- from: report_panel.sql
, feed AS (
    SELECT country, day, sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths
    FROM (
        SELECT coalesce(ca.canonical, country_or_region) AS country, province_or_state,
            try_strptime(date, '%Y-%m-%d')::DATE AS day,
            max(CASE WHEN trim(running_total_cases) = '' THEN 0 ELSE try_cast(regexp_extract(running_total_cases, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END) AS cases,
            max(CASE WHEN trim(running_total_deaths) = '' THEN 0 ELSE try_cast(regexp_extract(running_total_deaths, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) END) AS deaths
        FROM dashboard_feed
        LEFT JOIN country_alias ca ON ca.alias = country_or_region
        WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(date, 1, 4) <> '0000'
        GROUP BY ALL
    ) p
    WHERE day IS NOT NULL
    GROUP BY country, day
),
series AS (
    SELECT country, recordDate, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths
    FROM panel
    GROUP BY country, recordDate
)
SELECT coalesce(s.country, f.country) AS country, coalesce(s.recordDate, f.day) AS recordDate,
       CASE WHEN f.day IS NULL THEN 'series' WHEN s.recordDate IS NULL THEN 'feed' ELSE 'both' END AS found_in,
       s.confirmed AS series_confirmed, f.cases AS feed_cases, f.cases - s.confirmed AS case_difference,
       s.deaths AS series_deaths, f.deaths AS feed_deaths, f.deaths - s.deaths AS death_difference
FROM series s
FULL JOIN feed f ON f.country = s.country AND f.day = s.recordDate
