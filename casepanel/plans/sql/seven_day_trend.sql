-- from: report_panel.sql
SELECT state, country, recordDate, cases_7d, deaths_7d, previous_cases_7d,
       cases_7d / 7.0::DOUBLE AS avg_cases, deaths_7d / 7.0::DOUBLE AS avg_deaths
FROM (
    SELECT l.state, l.country, d.recordDate,
        -- Latest totals on the date, a week before and two weeks before.
        (coalesce(arg_max(s.confirmed, s.recordDate), 0)
            - coalesce(arg_max(s.confirmed, s.recordDate) FILTER (WHERE s.recordDate <= d.recordDate - 7), 0))::BIGINT AS cases_7d,
        (coalesce(arg_max(s.deaths, s.recordDate), 0)
            - coalesce(arg_max(s.deaths, s.recordDate) FILTER (WHERE s.recordDate <= d.recordDate - 7), 0))::BIGINT AS deaths_7d,
        (coalesce(arg_max(s.confirmed, s.recordDate) FILTER (WHERE s.recordDate <= d.recordDate - 7), 0)
            - coalesce(arg_max(s.confirmed, s.recordDate) FILTER (WHERE s.recordDate <= d.recordDate - 14), 0))::BIGINT AS previous_cases_7d
    FROM locations l
    CROSS JOIN dates d
    LEFT JOIN sums s ON s.state = l.state AND s.country = l.country AND s.recordDate <= d.recordDate
    GROUP BY l.state, l.country, d.recordDate
) t
