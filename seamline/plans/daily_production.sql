-- Per production date: tonnage with negatives as 0, and the mean grade rounded down to 2 places.
SELECT date,
       CAST(sum(CASE WHEN tons_extracted < 0 THEN 0 ELSE tons_extracted END) AS DOUBLE) AS total_production_daily,
       CASE WHEN count(quality_grade) > 0 THEN
         CAST((CAST(sum(quality_grade) * 10 AS HUGEINT) * 100) // CAST(count(quality_grade) * 10 AS HUGEINT) AS DOUBLE) / 100
       END AS average_quality_grade
FROM production_logs GROUP BY date
