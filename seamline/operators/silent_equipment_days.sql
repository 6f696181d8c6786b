-- Machine-days without a usable reading, over observed days and all seen ids (NULL id included).
WITH counted AS (
  SELECT CAST(substr("timestamp", 1, 10) AS DATE) AS date, equipment_id
  FROM equipment_sensors
  WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
days AS (SELECT DISTINCT date FROM counted),
ids AS (SELECT DISTINCT equipment_id FROM counted)
SELECT d.date, i.equipment_id
FROM days d CROSS JOIN ids i
WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.date = d.date AND c.equipment_id = i.equipment_id)
