-- Per machine and day: maintenance alerts with first and last alert times.
WITH counted AS (
  SELECT CAST(substr("timestamp", 1, 10) AS DATE) AS date, "timestamp", equipment_id, status, maintenance_alert,
         CASE WHEN isnan(fuel_consumption) THEN NULL ELSE CAST(fuel_consumption AS DECIMAL(38,6)) END AS fuel
  FROM equipment_sensors
  WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT equipment_id, date, count(*) AS alerts,
       min(strptime("timestamp", '%Y-%m-%d %H:%M:%S')) AS first_alert,
       max(strptime("timestamp", '%Y-%m-%d %H:%M:%S')) AS last_alert
FROM counted WHERE maintenance_alert GROUP BY equipment_id, date
