-- Clamped tonnage per date and cleaned shift name.
SELECT date,
       CASE lower(trim(shift)) WHEN 'day' THEN 'Day' WHEN 'night' THEN 'Night' ELSE trim(shift) END AS shift,
       CAST(sum(CASE WHEN tons_extracted < 0 THEN 0 ELSE tons_extracted END) AS DOUBLE) AS total_production,
       count(*) AS entries
FROM production_logs GROUP BY 1, 2
