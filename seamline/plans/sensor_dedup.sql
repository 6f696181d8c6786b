-- Distinct readings with their number of occurrences.
SELECT "timestamp", equipment_id, status, fuel_consumption, maintenance_alert, count(*) AS occurrences
FROM equipment_sensors GROUP BY ALL
