-- Share of labelled readings with a maintenance alert, per equipment type.
SELECT e.equipment_type, count(*) AS readings, count(s.maintenance_alert) AS labelled,
       count(*) FILTER (WHERE s.maintenance_alert) AS alerts,
       CASE WHEN count(s.maintenance_alert) > 0
            THEN count(*) FILTER (WHERE s.maintenance_alert) / count(s.maintenance_alert) END AS alert_rate
FROM equipment_sensors s JOIN equipment e USING (equipment_id)
GROUP BY e.equipment_type
