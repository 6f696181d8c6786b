-- Production entries with negative tonnage.
SELECT * FROM production_logs WHERE tons_extracted < 0
