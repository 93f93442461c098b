-- from: report_panel.sql
SELECT o.*, CASE WHEN l.state IS NULL THEN 'location_gone' ELSE 'date_gone' END AS reason
FROM index_documents o
LEFT JOIN locations l ON l.state = o.state AND l.country = o.country
WHERE NOT EXISTS (SELECT 1 FROM deltas d
                  WHERE d.state = o.state AND d.country = o.country AND d.recordDate = o.recordDate)
