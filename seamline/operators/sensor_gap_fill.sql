-- Usable readings (NaN fuel as NULL) plus one 'unknown' row per silent machine-day.
WITH counted AS (
  SELECT CAST(substr("timestamp", 1, 10) AS DATE) AS date, "timestamp", equipment_id, status,
         CASE WHEN isnan(fuel_consumption) THEN NULL ELSE fuel_consumption END AS fuel_consumption,
         maintenance_alert
  FROM equipment_sensors
  WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
days AS (SELECT DISTINCT date FROM counted),
ids AS (SELECT DISTINCT equipment_id FROM counted)
SELECT * FROM counted
UNION ALL
SELECT d.date, strftime(d.date, '%Y-%m-%d') || ' 59:59:59', i.equipment_id, 'unknown',
       CAST(NULL AS DOUBLE), CAST(NULL AS BOOLEAN)
FROM days d CROSS JOIN ids i
WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.date = d.date AND c.equipment_id = i.equipment_id)
