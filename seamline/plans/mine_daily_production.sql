-- Per mine and date: clamped tonnage, floored mean grade and entry counts, with mine names.
SELECT l.mine_id, m.mine_code, m.mine_name, l.date,
       CAST(sum(CASE WHEN tons_extracted < 0 THEN 0 ELSE tons_extracted END) AS DOUBLE) AS total_production,
       CASE WHEN count(quality_grade) > 0 THEN
         CAST((CAST(sum(quality_grade) * 10 AS HUGEINT) * 100) // CAST(count(quality_grade) * 10 AS HUGEINT) AS DOUBLE) / 100
       END AS average_quality_grade,
       count(*) AS entries,
       count(*) FILTER (WHERE tons_extracted < 0) AS negative_entries
FROM production_logs l LEFT JOIN mines m USING (mine_id)
GROUP BY l.mine_id, m.mine_code, m.mine_name, l.date
