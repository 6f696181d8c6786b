-- Reading ids missing from the register, and registered machines without readings.
SELECT 'unregistered' AS kind, equipment_id, count(*) AS readings
FROM equipment_sensors
WHERE equipment_id IS NOT NULL AND equipment_id NOT IN (SELECT equipment_id FROM equipment)
GROUP BY equipment_id
UNION ALL
SELECT 'silent', equipment_id, 0
FROM equipment
WHERE equipment_id NOT IN (SELECT equipment_id FROM equipment_sensors WHERE equipment_id IS NOT NULL)
