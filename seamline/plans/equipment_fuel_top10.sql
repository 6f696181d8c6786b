-- The ten machines of each mine with the most fuel over all readings.
WITH fuel AS (
  SELECT equipment_id,
         sum(CASE WHEN isnan(fuel_consumption) THEN NULL ELSE CAST(fuel_consumption AS DECIMAL(38,6)) END) AS total_fuel
  FROM equipment_sensors GROUP BY equipment_id
),
ranked AS (
  SELECT e.mine_id, f.equipment_id, f.total_fuel,
         row_number() OVER (PARTITION BY e.mine_id ORDER BY f.total_fuel DESC, f.equipment_id ASC) AS rank
  FROM fuel f JOIN equipment e USING (equipment_id)
  WHERE f.total_fuel IS NOT NULL
)
SELECT mine_id, CAST(rank AS INTEGER) AS rank, equipment_id, CAST(total_fuel AS DOUBLE) AS total_fuel
FROM ranked WHERE rank <= 10
