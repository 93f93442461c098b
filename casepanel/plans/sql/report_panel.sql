-- Report lines of both layouts with their report date and resolved location, the
-- sparse sums per location and date, the gap-free panel and its day-over-day changes.
-- Each query's own file selects from these common table expressions.
WITH lines AS (
    SELECT source_file, province_state, country_region, last_update, confirmed, deaths,
           recovered, latitude, longitude, file_modified, 'eight' AS layout
    FROM daily_reports
    UNION ALL
    SELECT source_file, province_state, country_region, last_update, confirmed, deaths,
           recovered, NULL::DOUBLE, NULL::DOUBLE, file_modified, 'six'
    FROM early_reports
),
country_alias(alias, canonical) AS (
    VALUES
        ('Mainland China', 'China'),
        ('Czechia', 'Czech Republic'),
        ('Hong Kong SAR', 'Hong Kong'),
        ('Iran (Islamic Republic of)', 'Iran'),
        ('Republic of Ireland', 'Ireland'),
        ('Macao SAR', 'Macau'),
        ('Republic of Moldova', 'Moldova'),
        ('occupied Palestinian territory', 'Palestine'),
        ('Russian Federation', 'Russia'),
        ('Korea, South', 'South Korea'),
        ('Republic of Korea', 'South Korea'),
        ('Taiwan*', 'Taiwan'),
        ('Taipei and environs', 'Taiwan'),
        ('UK', 'United Kingdom'),
        ('US', 'United States'),
        ('Viet Nam', 'Vietnam')
),
state_alias(alias, canonical) AS (
    VALUES
        ('AL', 'Alabama'),
        ('AK', 'Alaska'),
        ('AZ', 'Arizona'),
        ('AR', 'Arkansas'),
        ('CA', 'California'),
        ('CO', 'Colorado'),
        ('CT', 'Connecticut'),
        ('DE', 'Delaware'),
        ('FL', 'Florida'),
        ('GA', 'Georgia'),
        ('HI', 'Hawaii'),
        ('ID', 'Idaho'),
        ('IL', 'Illinois'),
        ('IN', 'Indiana'),
        ('IA', 'Iowa'),
        ('KS', 'Kansas'),
        ('KY', 'Kentucky'),
        ('LA', 'Louisiana'),
        ('ME', 'Maine'),
        ('MD', 'Maryland'),
        ('MA', 'Massachusetts'),
        ('MI', 'Michigan'),
        ('MN', 'Minnesota'),
        ('MS', 'Mississippi'),
        ('MO', 'Missouri'),
        ('MT', 'Montana'),
        ('NE', 'Nebraska'),
        ('NV', 'Nevada'),
        ('NH', 'New Hampshire'),
        ('NJ', 'New Jersey'),
        ('NM', 'New Mexico'),
        ('NY', 'New York'),
        ('NC', 'North Carolina'),
        ('ND', 'North Dakota'),
        ('OH', 'Ohio'),
        ('OK', 'Oklahoma'),
        ('OR', 'Oregon'),
        ('PA', 'Pennsylvania'),
        ('RI', 'Rhode Island'),
        ('SC', 'South Carolina'),
        ('SD', 'South Dakota'),
        ('TN', 'Tennessee'),
        ('TX', 'Texas'),
        ('UT', 'Utah'),
        ('VT', 'Vermont'),
        ('VA', 'Virginia'),
        ('WA', 'Washington'),
        ('WV', 'West Virginia'),
        ('WI', 'Wisconsin'),
        ('WY', 'Wyoming'),
        ('From Diamond Princess', 'Diamond Princess'),
        ('Unassigned Location (From Diamond Princess)', 'Diamond Princess')
),
parsed AS (
    SELECT l.*,
        regexp_extract(source_file, '[^/]*$') AS file_name,
        CASE WHEN regexp_full_match(regexp_extract(source_file, '[^/]*$'), '[0-9]{2}-[0-9]{2}-[0-9]{4}[.]csv')
                  AND substr(regexp_extract(source_file, '[^/]*$'), 7, 4) <> '0000'
             THEN try_strptime(substr(regexp_extract(source_file, '[^/]*$'), 1, 10), '%m-%d-%Y')::DATE
        END AS recordDate,
        CASE WHEN province_state IS NULL AND country_region IS NULL THEN 1
             WHEN province_state IS NULL AND country_region = 'UK' THEN 2
             WHEN province_state IS NULL THEN 3
             WHEN country_region IS NULL THEN 4
             WHEN contains(province_state, ',') THEN 5
             ELSE 6
        END AS rule,
        regexp_replace(province_state, '(, )+$', '') AS stripped
    FROM lines l
),
tokened AS (
    SELECT p.*,
        CASE WHEN rule = 5 AND stripped <> '' THEN string_split(stripped, ', ')[2]
             WHEN rule = 6 THEN province_state
        END AS token,
        CASE WHEN rule = 5 AND stripped <> '' THEN string_split(stripped, ', ')[1] END AS first_part
    FROM parsed p
),
located AS (
    SELECT t.*,
        CASE WHEN rule = 1 THEN 'None Available'
             WHEN rule = 2 THEN 'UK'
             WHEN rule = 3 THEN coalesce(ca.canonical, country_region)
             WHEN rule = 4 OR token IS NULL THEN NULL
             ELSE coalesce(sa.canonical, token)
        END AS state,
        CASE WHEN rule = 1 THEN 'None Available'
             WHEN rule = 2 THEN 'United Kingdom'
             WHEN rule = 3 THEN coalesce(ca.canonical, country_region)
             WHEN rule = 4 OR token IS NULL THEN NULL
             ELSE coalesce(ca.canonical, country_region)
        END AS country,
        CASE WHEN rule = 4 OR (rule = 5 AND token IS NULL) THEN NULL
             WHEN rule = 5 THEN regexp_replace(replace(first_part, 'County', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
             ELSE 'None Available'
        END AS county,
        CASE WHEN recordDate IS NULL THEN 'bad_file_name'
             WHEN rule = 4 THEN 'no_country'
             WHEN rule = 5 AND token IS NULL THEN 'bad_locality'
        END AS reason
    FROM tokened t
    LEFT JOIN country_alias ca ON ca.alias = t.country_region
    LEFT JOIN state_alias sa ON sa.alias = t.token
),
kept AS (
    SELECT * FROM located WHERE reason IS NULL
),
sums AS (
    SELECT state, country, recordDate,
        sum(coalesce(confirmed, 0))::BIGINT AS confirmed,
        sum(coalesce(deaths, 0))::BIGINT AS deaths,
        sum(coalesce(recovered, 0))::BIGINT AS recovered,
        count(*)::BIGINT AS lines
    FROM kept
    GROUP BY state, country, recordDate
),
dates AS (
    SELECT DISTINCT recordDate FROM sums
),
locations AS (
    SELECT DISTINCT state, country FROM sums
),
-- Spark's 32-bit Murmur3 row hash (seed 42) of state and country, per location.
location_hash AS (
    SELECT state, country,
        hex(encode(state)) AS s_hex,
        octet_length(encode(state)) AS s_len,
        list_reduce(list_concat(list_transform(range(s_len // 4), lambda i: ('0x' || substr(s_hex, 2 * (4 * i) + 1, 2))::BIGINT | (('0x' || substr(s_hex, 2 * (4 * i + 1) + 1, 2))::BIGINT << 8) | (('0x' || substr(s_hex, 2 * (4 * i + 2) + 1, 2))::BIGINT << 16) | (('0x' || substr(s_hex, 2 * (4 * i + 3) + 1, 2))::BIGINT << 24)), list_transform(range(s_len // 4 * 4, s_len), lambda i: ('0x' || substr(s_hex, 2 * (i) + 1, 2))::BIGINT + CASE WHEN ('0x' || substr(s_hex, 2 * (i) + 1, 2))::BIGINT >= 128 THEN 4294967040 ELSE 0 END)), lambda h, k: (((((xor(h, (((((((((k)::HUGEINT * 3432918353) % 4294967296)::BIGINT) << 15) | (((((k)::HUGEINT * 3432918353) % 4294967296)::BIGINT) >> 17)) & 4294967295)::HUGEINT * 461845907) % 4294967296)::BIGINT)) << 13) | ((xor(h, (((((((((k)::HUGEINT * 3432918353) % 4294967296)::BIGINT) << 15) | (((((k)::HUGEINT * 3432918353) % 4294967296)::BIGINT) >> 17)) & 4294967295)::HUGEINT * 461845907) % 4294967296)::BIGINT)) >> 19)) & 4294967295) * 5 + 3864292196) % 4294967296, 42) AS s_red,
        xor(s_red, s_len) AS s_f1,
        xor(s_f1, s_f1 >> 16) AS s_f2,
        (((s_f2)::HUGEINT * 2246822507) % 4294967296)::BIGINT AS s_f3,
        xor(s_f3, s_f3 >> 13) AS s_f4,
        (((s_f4)::HUGEINT * 3266489909) % 4294967296)::BIGINT AS s_f5,
        xor(s_f5, s_f5 >> 16) AS s_f6,
        hex(encode(country)) AS c_hex,
        octet_length(encode(country)) AS c_len,
        list_reduce(list_concat(list_transform(range(c_len // 4), lambda i: ('0x' || substr(c_hex, 2 * (4 * i) + 1, 2))::BIGINT | (('0x' || substr(c_hex, 2 * (4 * i + 1) + 1, 2))::BIGINT << 8) | (('0x' || substr(c_hex, 2 * (4 * i + 2) + 1, 2))::BIGINT << 16) | (('0x' || substr(c_hex, 2 * (4 * i + 3) + 1, 2))::BIGINT << 24)), list_transform(range(c_len // 4 * 4, c_len), lambda i: ('0x' || substr(c_hex, 2 * (i) + 1, 2))::BIGINT + CASE WHEN ('0x' || substr(c_hex, 2 * (i) + 1, 2))::BIGINT >= 128 THEN 4294967040 ELSE 0 END)), lambda h, k: (((((xor(h, (((((((((k)::HUGEINT * 3432918353) % 4294967296)::BIGINT) << 15) | (((((k)::HUGEINT * 3432918353) % 4294967296)::BIGINT) >> 17)) & 4294967295)::HUGEINT * 461845907) % 4294967296)::BIGINT)) << 13) | ((xor(h, (((((((((k)::HUGEINT * 3432918353) % 4294967296)::BIGINT) << 15) | (((((k)::HUGEINT * 3432918353) % 4294967296)::BIGINT) >> 17)) & 4294967295)::HUGEINT * 461845907) % 4294967296)::BIGINT)) >> 19)) & 4294967295) * 5 + 3864292196) % 4294967296, s_f6) AS c_red,
        xor(c_red, c_len) AS c_f1,
        xor(c_f1, c_f1 >> 16) AS c_f2,
        (((c_f2)::HUGEINT * 2246822507) % 4294967296)::BIGINT AS c_f3,
        xor(c_f3, c_f3 >> 13) AS c_f4,
        (((c_f4)::HUGEINT * 3266489909) % 4294967296)::BIGINT AS c_f5,
        xor(c_f5, c_f5 >> 16) AS c_f6
    FROM locations
),
panel AS (
    SELECT l.state, l.country, d.recordDate,
        coalesce(s.confirmed, 0)::INTEGER AS confirmed,
        coalesce(s.deaths, 0)::INTEGER AS deaths,
        coalesce(s.recovered, 0)::INTEGER AS recovered,
        coalesce(s.lines, 0)::BIGINT AS lines,
        s.state IS NULL AS filled,
        (date_diff('day', DATE '1970-01-01', d.recordDate) + 4294967296) % 4294967296 AS d_days,
        (((((xor(l.seed, (((((((((d_days)::HUGEINT * 3432918353) % 4294967296)::BIGINT) << 15) | (((((d_days)::HUGEINT * 3432918353) % 4294967296)::BIGINT) >> 17)) & 4294967295)::HUGEINT * 461845907) % 4294967296)::BIGINT)) << 13) | ((xor(l.seed, (((((((((d_days)::HUGEINT * 3432918353) % 4294967296)::BIGINT) << 15) | (((((d_days)::HUGEINT * 3432918353) % 4294967296)::BIGINT) >> 17)) & 4294967295)::HUGEINT * 461845907) % 4294967296)::BIGINT)) >> 19)) & 4294967295) * 5 + 3864292196) % 4294967296 AS d_red,
        xor(d_red, 4) AS d_f1,
        xor(d_f1, d_f1 >> 16) AS d_f2,
        (((d_f2)::HUGEINT * 2246822507) % 4294967296)::BIGINT AS d_f3,
        xor(d_f3, d_f3 >> 13) AS d_f4,
        (((d_f4)::HUGEINT * 3266489909) % 4294967296)::BIGINT AS d_f5,
        xor(d_f5, d_f5 >> 16) AS d_f6,
        (CASE WHEN d_f6 >= 2147483648 THEN d_f6 - 4294967296 ELSE d_f6 END)::INTEGER AS id
    FROM (SELECT state, country, c_f6 AS seed FROM location_hash) l
    CROSS JOIN dates d
    LEFT JOIN sums s
        ON s.state = l.state AND s.country = l.country AND s.recordDate = d.recordDate
),
deltas AS (
    SELECT state, country, recordDate, confirmed, deaths, recovered, id,
        (confirmed - lag(confirmed, 1, 0) OVER w)::INTEGER AS newConfirmed,
        (deaths - lag(deaths, 1, 0) OVER w)::INTEGER AS newDeaths,
        (recovered - lag(recovered, 1, 0) OVER w)::INTEGER AS newRecovered,
        filled,
        coalesce(lag(filled) OVER w, false) AS after_gap,
        lines
    FROM panel
    WINDOW w AS (PARTITION BY state, country ORDER BY recordDate)
)
