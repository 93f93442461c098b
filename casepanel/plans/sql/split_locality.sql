-- from: report_panel.sql
SELECT DISTINCT province_state,
       CASE WHEN stripped = '' THEN []::VARCHAR[] ELSE string_split(stripped, ', ') END AS parts,
       parts[2] AS state_token,
       parts[2] IS NOT NULL AS ok
FROM parsed
WHERE contains(province_state, ',')
