-- Successful weather responses unpacked to one row per response and day.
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
