-- from: report_panel.sql
SELECT id, recordDate, state, country, confirmed AS totalConfirmed, newConfirmed,
       deaths AS totalDeaths, newDeaths, recovered AS totalRecovered, newRecovered, 'new' AS origin
FROM deltas
UNION ALL
SELECT DISTINCT id, recordDate, state, country, totalConfirmed, newConfirmed, totalDeaths,
       newDeaths, totalRecovered, newRecovered, 'kept' AS origin
FROM index_documents o
WHERE NOT EXISTS (SELECT 1 FROM deltas d
                  WHERE d.state = o.state AND d.country = o.country AND d.recordDate = o.recordDate)
