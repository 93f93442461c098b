-- from: report_panel.sql
SELECT row_number() OVER (ORDER BY confirmed DESC, deaths DESC, country, state)::INTEGER AS rank,
       state, country, confirmed, deaths, recovered, newConfirmed
FROM deltas
WHERE recordDate = (SELECT max(recordDate) FROM dates)
QUALIFY rank <= 25
