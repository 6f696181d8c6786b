-- Production dates without a district rain class, with the cause.
WITH latest AS (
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
  )
  SELECT site_id, date, temperature_2m_mean, precipitation_sum,
         CASE WHEN precipitation_sum = 0 THEN 'non-rainy' WHEN precipitation_sum > 0 THEN 'rainy' END AS weather_impact,
         request_id
  FROM ranked WHERE rn = 1
),
district AS (
  SELECT l.* FROM latest l WHERE l.site_id IN (SELECT site_id FROM weather_sites WHERE mine_id IS NULL)
),
dates AS (SELECT DISTINCT date FROM production_logs)
SELECT d.date,
       CASE WHEN w.date IS NULL THEN 'no weather row'
            WHEN w.precipitation_sum IS NULL THEN 'precipitation null'
            WHEN w.precipitation_sum < 0 THEN 'precipitation negative' END AS cause
FROM dates d LEFT JOIN district w USING (date)
WHERE w.date IS NULL OR w.precipitation_sum IS NULL OR w.precipitation_sum < 0
