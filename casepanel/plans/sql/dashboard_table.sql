-- from: feed_typed.sql
SELECT row_number() OVER (ORDER BY totalCases DESC NULLS LAST, countryOrRegion, provinceOrState, date DESC)::INTEGER AS position,
       strftime(date, '%Y-%m-%d') AS date, countryOrRegion, provinceOrState,
       newCases, totalCases, newDeaths, totalDeaths, population,
       CASE WHEN totalCases IS NOT NULL AND population IS NOT NULL AND population <> 0
            THEN printf('%.5f%%', 100.0::DOUBLE * totalCases::DOUBLE / population::DOUBLE) END AS percentOfPopulation
FROM (
    SELECT * FROM typed WHERE date IS NOT NULL
    ORDER BY date DESC, totalCases DESC NULLS LAST, countryOrRegion, provinceOrState
    LIMIT 25
) latest
