-- from: report_panel.sql
SELECT recordDate,
       row_number() OVER (PARTITION BY recordDate
                          ORDER BY newConfirmed DESC, confirmed DESC, country, state)::INTEGER AS rank,
       state, country, newConfirmed, confirmed
FROM deltas
QUALIFY rank <= 10
