-- Mean fuel per reading by mine and hour of day.
WITH counted AS (
  SELECT CAST(substr("timestamp", 1, 10) AS DATE) AS date, "timestamp", equipment_id, status, maintenance_alert,
         CASE WHEN isnan(fuel_consumption) THEN NULL ELSE CAST(fuel_consumption AS DECIMAL(38,6)) END AS fuel
  FROM equipment_sensors
  WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT e.mine_id, CAST(substr(c."timestamp", 12, 2) AS INTEGER) AS hour, count(*) AS fuel_readings,
       CAST(sum(c.fuel) AS DOUBLE) AS total_fuel, CAST(sum(c.fuel) AS DOUBLE) / count(*) AS mean_fuel
FROM counted c JOIN equipment e USING (equipment_id)
WHERE c.fuel IS NOT NULL
GROUP BY 1, 2
