-- Active rows of contract load 20240201, duplicates kept.
SELECT contract_id, pay_area_code, applied_cycle, status, input_time
FROM collection_management WHERE input_time = '20240201' AND status = '1'
