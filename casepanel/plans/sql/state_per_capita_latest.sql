-- from: report_panel.sql
SELECT d.state, d.confirmed, d.deaths, c.popestimate2019::BIGINT AS population,
       100000.0::DOUBLE * d.confirmed / c.popestimate2019::DOUBLE AS cases_per_100k,
       100000.0::DOUBLE * d.deaths / c.popestimate2019::DOUBLE AS deaths_per_100k,
       100.0::DOUBLE * d.confirmed / c.popestimate2019::DOUBLE AS pct_of_population
FROM deltas d
JOIN (SELECT DISTINCT name, popestimate2019 FROM census_population WHERE sumlev = '040') c
  ON c.name = d.state
WHERE d.country = 'United States' AND d.recordDate = (SELECT max(recordDate) FROM dates)
