-- Daily utilization of each equipment type (no gap rows).
WITH counted AS (
  SELECT CAST(substr("timestamp", 1, 10) AS DATE) AS date, "timestamp", equipment_id, status, maintenance_alert,
         CASE WHEN isnan(fuel_consumption) THEN NULL ELSE CAST(fuel_consumption AS DECIMAL(38,6)) END AS fuel
  FROM equipment_sensors
  WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT e.equipment_type, c.date, count(*) AS readings,
       count(*) FILTER (WHERE c.status = 'active') AS active_readings,
       floor(1000 * count(*) FILTER (WHERE c.status = 'active') / count(*)) / 10.0 AS utilization
FROM counted c JOIN equipment e USING (equipment_id)
GROUP BY e.equipment_type, c.date
