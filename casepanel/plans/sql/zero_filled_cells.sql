-- from: report_panel.sql
SELECT d.state, d.country, count(*)::BIGINT AS report_dates,
       count_if(filled)::BIGINT AS filled_dates,
       count_if(filled AND d.recordDate > r.first_reported AND d.recordDate < r.last_reported)::BIGINT AS inner_filled,
       r.first_reported, r.last_reported
FROM deltas d
JOIN (
    SELECT state, country, min(recordDate) AS first_reported, max(recordDate) AS last_reported
    FROM sums GROUP BY state, country
) r ON r.state = d.state AND r.country = d.country
GROUP BY d.state, d.country, r.first_reported, r.last_reported
