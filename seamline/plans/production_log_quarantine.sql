-- Production entries breaking a data rule, with their sorted reasons.
WITH marked AS (
  SELECT l.*, list_sort(list_filter([
           CASE WHEN tons_extracted IS NULL THEN 'missing tonnage' END,
           CASE WHEN tons_extracted < 0 THEN 'negative tonnage' END,
           CASE WHEN quality_grade IS NULL THEN 'missing grade' END,
           CASE WHEN shift IS NULL OR shift NOT IN ('Day', 'Night') THEN 'bad shift' END,
           CASE WHEN l.mine_id NOT IN (SELECT mine_id FROM mines) THEN 'unknown mine' END
         ], lambda x: x IS NOT NULL)) AS reasons
  FROM production_logs l
)
SELECT * FROM marked WHERE len(reasons) > 0
