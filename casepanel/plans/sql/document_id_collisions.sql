-- from: report_panel.sql
SELECT id, count(*)::BIGINT AS n,
       list_sort(list(state || '|' || country || '|' || strftime(recordDate, '%Y-%m-%d'))) AS keys
FROM deltas
GROUP BY id
HAVING count(*) >= 2
