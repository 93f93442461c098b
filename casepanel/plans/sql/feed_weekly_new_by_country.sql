-- from: feed_typed.sql
SELECT countryOrRegion, week, sum(newCases)::BIGINT AS new_cases,
       sum(newDeaths)::BIGINT AS new_deaths, count(*)::BIGINT AS rows,
       count_if(newCases IS NULL OR newDeaths IS NULL)::BIGINT AS null_values
FROM typed
WHERE date IS NOT NULL
GROUP BY countryOrRegion, week
