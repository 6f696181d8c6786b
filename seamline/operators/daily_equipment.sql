-- Per reading day: utilization over readings plus gap rows, and whole litres of fuel.
WITH counted AS (
  SELECT CAST(substr("timestamp", 1, 10) AS DATE) AS date, equipment_id, status,
         CASE WHEN isnan(fuel_consumption) THEN NULL ELSE CAST(fuel_consumption AS DECIMAL(38,6)) END AS fuel
  FROM equipment_sensors
  WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
days AS (SELECT DISTINCT date FROM counted),
ids AS (SELECT DISTINCT equipment_id FROM counted),
gaps AS (
  SELECT d.date, count(*) AS n
  FROM days d CROSS JOIN ids i
  WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.date = d.date AND c.equipment_id = i.equipment_id)
  GROUP BY d.date
),
agg AS (
  SELECT date, count(*) AS readings, count(*) FILTER (WHERE status = 'active') AS active, sum(fuel) AS fuel
  FROM counted GROUP BY date
)
SELECT a.date,
       floor(1000 * a.active / (a.readings + coalesce(g.n, 0))) / 10.0 AS equipment_utilization,
       CAST(floor(a.fuel) AS DOUBLE) AS total_fuel_consumption
FROM agg a LEFT JOIN gaps g USING (date)
