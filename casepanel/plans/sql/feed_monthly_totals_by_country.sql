-- from: feed_typed.sql
SELECT countryOrRegion, month, sum(end_cases)::BIGINT AS end_total_cases,
       sum(end_deaths)::BIGINT AS end_total_deaths, count(*)::BIGINT AS provinces
FROM (
    SELECT countryOrRegion, provinceOrState, month,
           max(totalCases) FILTER (WHERE date = last_date) AS end_cases,
           max(totalDeaths) FILTER (WHERE date = last_date) AS end_deaths
    FROM (
        SELECT *, max(date) OVER (PARTITION BY countryOrRegion, provinceOrState, month) AS last_date
        FROM typed WHERE date IS NOT NULL
    ) t
    GROUP BY countryOrRegion, provinceOrState, month
) p
GROUP BY countryOrRegion, month
