-- Per machine: breakdowns, observed and down seconds, availability and mean times down and up.
WITH parsed AS (
  SELECT lower(trim(status, ' ')) AS status, coalesce(
           (SELECT min(e.equipment_id) FROM equipment e WHERE e.equipment_id = p.equipment_id),
           (SELECT min(e.equipment_id) FROM equipment e
            WHERE lower(trim(e.equipment_id, ' ')) = lower(trim(p.equipment_id, ' '))),
           p.equipment_id) AS equipment_id,
         CASE
    WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match("timestamp", '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
      THEN try_strptime("timestamp", '%d/%m/%Y %H:%M') END AS t
  FROM equipment_sensors p
),
times AS (
  SELECT equipment_id, t, bool_or(status IN ('maintenance', 'offline')) AS down
  FROM parsed WHERE t IS NOT NULL AND equipment_id IS NOT NULL AND status IS NOT NULL GROUP BY ALL
),
steps AS (
  SELECT *, lag(down, 1, false) OVER w AS was_down, date_diff('second', t, lead(t) OVER w) AS lasts
  FROM times WINDOW w AS (PARTITION BY equipment_id ORDER BY t)
),
total AS (
  SELECT equipment_id, count(*) FILTER (WHERE down AND NOT was_down) AS breakdowns,
         date_diff('second', min(t), max(t)) AS observed_seconds,
         CAST(coalesce(sum(lasts) FILTER (WHERE down), 0) AS BIGINT) AS down_seconds
  FROM steps GROUP BY equipment_id
)
SELECT *, (observed_seconds - down_seconds) / nullif(observed_seconds, 0) AS availability,
       down_seconds / nullif(breakdowns, 0) AS mean_down_seconds,
       (observed_seconds - down_seconds) / nullif(breakdowns, 0) AS mean_up_seconds
FROM total
