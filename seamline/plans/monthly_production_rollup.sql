-- Monthly clamped tonnage per mine, month subtotals and a grand total.
SELECT CASE grouping(month, mine_id) WHEN 0 THEN 'mine' WHEN 1 THEN 'month' ELSE 'all' END AS level,
       month, mine_id,
       CAST(sum(tons) AS DECIMAL(20,2)) AS total_production, count(*) AS entries
FROM (SELECT date_trunc('month', date)::DATE AS month, mine_id,
             CASE WHEN tons_extracted < 0 THEN 0 ELSE tons_extracted END AS tons
      FROM production_logs)
GROUP BY ROLLUP (month, mine_id)
