-- One weather request per run of days of a site's window that lack a rain class.
WITH daily AS (
  WITH ok AS (
    SELECT request_id, site_id, fetched_at, json_extract(body, '$.daily') AS daily
    FROM weather_responses
    WHERE status = 200 AND json_valid(body) AND json_type(json_extract(body, '$.daily')) = 'OBJECT'
  ),
  arrays AS (
    SELECT request_id, site_id, fetched_at,
           coalesce(json_extract(daily, '$.time'), '[]') AS t,
           coalesce(json_extract(daily, '$.temperature_2m_mean'), '[]') AS temp,
           coalesce(json_extract(daily, '$.precipitation_sum'), '[]') AS rain
    FROM ok
  ),
  pos AS (
    SELECT *, unnest(range(CAST(json_array_length(t) AS BIGINT))) AS i FROM arrays
  )
  SELECT request_id, site_id, fetched_at,
         TRY_CAST(json_extract_string(t, '$[' || i || ']') AS DATE) AS date,
         CASE WHEN isnan(TRY_CAST(json_extract_string(temp, '$[' || i || ']') AS DOUBLE)) THEN NULL
              ELSE TRY_CAST(json_extract_string(temp, '$[' || i || ']') AS DOUBLE) END AS temperature_2m_mean,
         CASE WHEN isnan(TRY_CAST(json_extract_string(rain, '$[' || i || ']') AS DOUBLE)) THEN NULL
              ELSE TRY_CAST(json_extract_string(rain, '$[' || i || ']') AS DOUBLE) END AS precipitation_sum
  FROM pos
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, date ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM daily
),
latest AS (
  SELECT site_id, date, temperature_2m_mean, precipitation_sum,
         CASE WHEN precipitation_sum = 0 THEN 'non-rainy' WHEN precipitation_sum > 0 THEN 'rainy' END AS weather_impact,
         request_id
  FROM ranked WHERE rn = 1
),
days AS (
  SELECT site_id, latitude, longitude, timezone, CAST(unnest(generate_series(
    greatest(start_date, DATE '2026-03-01' - INTERVAL 93 DAYS), end_date, INTERVAL 1 DAY)) AS DATE) AS date
  FROM weather_sites
),
runs AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY site_id ORDER BY date) AS INTEGER) AS run
  FROM days d WHERE NOT EXISTS (
    SELECT 1 FROM latest l WHERE l.site_id = d.site_id AND l.date = d.date AND l.weather_impact IS NOT NULL)
),
w AS (
  SELECT site_id, latitude, longitude, timezone, min(date) AS start_date, max(date) AS end_date, count(*) AS days
  FROM runs GROUP BY site_id, latitude, longitude, timezone, run
)
SELECT site_id, start_date, end_date, days,
       'https://weather.invalid/v1/forecast?latitude=' || CAST(latitude AS VARCHAR)
       || '&longitude=' || CAST(longitude AS VARCHAR)
       || '&daily=temperature_2m_mean,precipitation_sum&timezone=' || replace(timezone, '/', '%2F')
       || '&past_days=0&start_date=' || strftime(start_date, '%Y-%m-%d')
       || '&end_date=' || strftime(end_date, '%Y-%m-%d') AS url
FROM w
