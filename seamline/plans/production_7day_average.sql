-- Trailing seven-day mean of each mine's daily production over present dates.
WITH daily AS (
  SELECT mine_id, date,
         CAST(sum(CASE WHEN tons_extracted < 0 THEN 0 ELSE tons_extracted END) AS DOUBLE) AS total_production,
         CASE WHEN count(quality_grade) > 0 THEN
           CAST((CAST(sum(quality_grade) * 10 AS HUGEINT) * 100) // CAST(count(quality_grade) * 10 AS HUGEINT) AS DOUBLE) / 100
         END AS average_quality_grade
  FROM production_logs GROUP BY mine_id, date
)
SELECT mine_id, date, total_production,
       avg(total_production) OVER w AS avg_7d,
       count(total_production) OVER w AS days_in_window
FROM daily
WINDOW w AS (PARTITION BY mine_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
