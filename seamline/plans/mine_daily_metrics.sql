-- Per mine and production date: production, grade, utilization with the mine's gap rows,
-- floored fuel per ton and the mine site's rain class.
WITH counted AS (
  SELECT CAST(substr("timestamp", 1, 10) AS DATE) AS date, equipment_id, status,
         CASE WHEN isnan(fuel_consumption) THEN NULL ELSE CAST(fuel_consumption AS DECIMAL(38,6)) END AS fuel
  FROM equipment_sensors
  WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
mined AS (SELECT e.mine_id, c.* FROM counted c JOIN equipment e USING (equipment_id)),
n_ids AS (SELECT mine_id, count(DISTINCT equipment_id) AS n FROM mined GROUP BY mine_id),
per_day AS (
  SELECT mine_id, date, count(*) AS readings, count(*) FILTER (WHERE status = 'active') AS active,
         count(DISTINCT equipment_id) AS reporting, sum(fuel) AS fuel
  FROM mined GROUP BY mine_id, date
),
usage AS (
  SELECT p.mine_id, p.date, floor(1000 * p.active / (p.readings + n.n - p.reporting)) / 10.0 AS utilization,
         floor(p.fuel) AS fuel
  FROM per_day p JOIN n_ids n USING (mine_id)
),
prod AS (
  SELECT mine_id, date, sum(CASE WHEN tons_extracted < 0 THEN 0 ELSE tons_extracted END) AS tons,
         CASE WHEN count(quality_grade) > 0 THEN
           CAST((CAST(sum(quality_grade) * 10 AS HUGEINT) * 100) // CAST(count(quality_grade) * 10 AS HUGEINT) AS DOUBLE) / 100
         END AS average_quality_grade
  FROM production_logs GROUP BY mine_id, date
),
latest AS (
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
mine_weather AS (
  SELECT s.mine_id, l.date, l.weather_impact
  FROM latest l JOIN weather_sites s USING (site_id) WHERE s.mine_id IS NOT NULL
)
SELECT p.mine_id, p.date, CAST(p.tons AS DOUBLE) AS total_production, p.average_quality_grade,
       coalesce(u.utilization, 0.0) AS equipment_utilization,
       CASE WHEN u.fuel IS NOT NULL AND p.tons <> 0 THEN
         CAST((CAST(u.fuel * 100 AS HUGEINT) * 1000) // CAST(p.tons * 100 AS HUGEINT) AS DOUBLE) / 1000
       END AS fuel_efficiency,
       w.weather_impact
FROM prod p LEFT JOIN usage u USING (mine_id, date) LEFT JOIN mine_weather w USING (mine_id, date)
