-- from: feed_typed.sql
SELECT date, countryOrRegion, provinceOrState, totalCases, population,
       CASE WHEN totalCases IS NOT NULL AND population IS NOT NULL AND population <> 0
            THEN 100.0::DOUBLE * totalCases::DOUBLE / population::DOUBLE END AS pct
FROM typed
WHERE date IS NOT NULL
