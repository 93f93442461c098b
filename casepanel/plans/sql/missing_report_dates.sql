-- from: report_panel.sql
SELECT day, previous_date, next_date, date_diff('day', previous_date, next_date)::INTEGER AS gap_days
FROM (
    SELECT day,
           (SELECT max(recordDate) FROM dates WHERE recordDate < day) AS previous_date,
           (SELECT min(recordDate) FROM dates WHERE recordDate > day) AS next_date
    FROM (
        SELECT gs::DATE AS day
        FROM generate_series((SELECT min(recordDate) FROM dates)::TIMESTAMP,
                             (SELECT max(recordDate) FROM dates)::TIMESTAMP, INTERVAL 1 DAY) t(gs)
    ) cal
    WHERE day NOT IN (SELECT recordDate FROM dates)
) m
