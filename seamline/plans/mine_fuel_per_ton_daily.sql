-- Per mine and production date: readings, gap rows and exact fuel of the mine's machines, and fuel per ton.
WITH counted AS (
  SELECT CAST(substr("timestamp", 1, 10) AS DATE) AS date, equipment_id,
         CASE WHEN NOT isnan(fuel_consumption) THEN CAST(fuel_consumption AS DECIMAL(38,6)) END AS fuel
  FROM equipment_sensors
  WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
mined AS (SELECT c.*, e.mine_id FROM counted c JOIN equipment e USING (equipment_id)),
machines AS (SELECT mine_id, count(DISTINCT equipment_id) AS machines FROM mined GROUP BY mine_id),
daily AS (
  SELECT mine_id, date, count(*) AS readings, count(DISTINCT equipment_id) AS reporting, CAST(sum(fuel) AS DOUBLE) AS fuel
  FROM mined GROUP BY ALL
),
production AS (
  SELECT mine_id, date, CAST(sum(greatest(tons_extracted, 0) + 0 * tons_extracted) AS DOUBLE) AS total_production
  FROM production_logs GROUP BY ALL
)
SELECT p.mine_id, p.date, total_production, coalesce(readings, 0) AS readings,
       CASE WHEN p.date IN (SELECT date FROM counted)
            THEN coalesce(machines, 0) - coalesce(reporting, 0) ELSE 0 END AS gap_rows,
       fuel, fuel / nullif(total_production, 0) AS fuel_per_ton
FROM production p LEFT JOIN daily d ON d.mine_id = p.mine_id AND d.date = p.date
LEFT JOIN machines m ON m.mine_id = p.mine_id
