-- Contracts with several active rows in one monthly load.
SELECT input_time, contract_id, COUNT(*) AS active_rows,
       COUNT(DISTINCT pay_area_code) AS pay_areas, COUNT(DISTINCT applied_cycle) AS cycles
FROM collection_management WHERE status = '1'
GROUP BY 1, 2 HAVING COUNT(*) >= 2
