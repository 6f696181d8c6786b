-- Raw readings that cannot be used, with their sorted reasons.
WITH marked AS (
  SELECT *, list_sort(list_filter([
           CASE WHEN "timestamp" IS NULL
                  OR NOT regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  OR try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad timestamp' END,
           CASE WHEN equipment_id IS NULL THEN 'missing equipment' END,
           CASE WHEN status IS NULL THEN 'missing status' END,
           CASE WHEN fuel_consumption IS NULL OR isnan(fuel_consumption) THEN 'missing fuel' END
         ], lambda x: x IS NOT NULL)) AS reasons
  FROM equipment_sensors
)
SELECT * FROM marked WHERE len(reasons) > 0
