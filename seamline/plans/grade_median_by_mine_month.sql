-- Exact median grade per mine and month.
SELECT mine_id, date_trunc('month', date)::DATE AS month, count(quality_grade) AS entries,
       median(CAST(quality_grade AS DOUBLE)) AS median_grade
FROM production_logs GROUP BY 1, 2
