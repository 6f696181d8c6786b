-- Distinct readings with parsed times, cleaned statuses, registered ids and the source rows behind each.
WITH parsed AS (
  SELECT *, CASE
    WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match("timestamp", '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
      THEN try_strptime("timestamp", '%d/%m/%Y %H:%M') END AS reading_time
  FROM equipment_sensors
),
named AS (
  SELECT reading_time, coalesce(
           (SELECT min(e.equipment_id) FROM equipment e WHERE e.equipment_id = p.equipment_id),
           (SELECT min(e.equipment_id) FROM equipment e
            WHERE lower(trim(e.equipment_id, ' ')) = lower(trim(p.equipment_id, ' '))),
           p.equipment_id) AS equipment_id,
         lower(trim(status, ' ')) AS status,
         CASE WHEN NOT isnan(fuel_consumption) THEN fuel_consumption END AS fuel_consumption, maintenance_alert
  FROM parsed p WHERE reading_time IS NOT NULL
)
SELECT reading_time, equipment_id, e.mine_id, e.equipment_type, status, fuel_consumption, maintenance_alert,
       count(*) AS occurrences
FROM named LEFT JOIN equipment e USING (equipment_id)
GROUP BY ALL
