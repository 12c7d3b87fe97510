-- Active rows of contract load 20240201 that apply to cycle 20240201.
SELECT contract_id, pay_area_code, applied_cycle, status, input_time
FROM collection_management
WHERE input_time = '20240201' AND status = '1' AND applied_cycle = '20240201'
