-- from: report_panel.sql
SELECT n.*, CASE WHEN o.state IS NULL THEN 'added' ELSE 'updated' END AS change
FROM (SELECT id, recordDate, state, country, confirmed AS totalConfirmed, newConfirmed,
       deaths AS totalDeaths, newDeaths, recovered AS totalRecovered, newRecovered FROM deltas) n
LEFT JOIN (SELECT DISTINCT * FROM index_documents) o
  ON o.state = n.state AND o.country = n.country AND o.recordDate = n.recordDate
WHERE o.state IS NULL
   OR o.id <> n.id OR o.totalConfirmed <> n.totalConfirmed OR o.newConfirmed <> n.newConfirmed
   OR o.totalDeaths <> n.totalDeaths OR o.newDeaths <> n.newDeaths
   OR o.totalRecovered <> n.totalRecovered OR o.newRecovered <> n.newRecovered
