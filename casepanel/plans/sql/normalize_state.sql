-- from: report_panel.sql
SELECT DISTINCT token, coalesce(sa.canonical, token) AS state, sa.canonical IS NOT NULL AS is_alias
FROM (
    SELECT CASE WHEN contains(province_state, ',')
                THEN CASE WHEN stripped <> '' THEN string_split(stripped, ', ')[2] END
                ELSE province_state END AS token
    FROM parsed
) t
LEFT JOIN state_alias sa ON sa.alias = t.token
WHERE token IS NOT NULL
