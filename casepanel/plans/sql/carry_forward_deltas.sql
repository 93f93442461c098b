-- from: report_panel.sql
SELECT state, country, recordDate, confirmed, deaths, recovered,
       (confirmed - lag(confirmed, 1, 0) OVER w)::INTEGER AS newConfirmed,
       (deaths - lag(deaths, 1, 0) OVER w)::INTEGER AS newDeaths,
       (recovered - lag(recovered, 1, 0) OVER w)::INTEGER AS newRecovered,
       carried
FROM (
    SELECT state, country, recordDate,
           coalesce(last_value(CASE WHEN NOT filled THEN confirmed END IGNORE NULLS) OVER u, 0)::INTEGER AS confirmed,
           coalesce(last_value(CASE WHEN NOT filled THEN deaths END IGNORE NULLS) OVER u, 0)::INTEGER AS deaths,
           coalesce(last_value(CASE WHEN NOT filled THEN recovered END IGNORE NULLS) OVER u, 0)::INTEGER AS recovered,
           filled AND (last_value(CASE WHEN NOT filled THEN recordDate END IGNORE NULLS) OVER u) IS NOT NULL AS carried
    FROM deltas
    WINDOW u AS (PARTITION BY state, country ORDER BY recordDate ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) c
WINDOW w AS (PARTITION BY state, country ORDER BY recordDate)
