-- Channel charges whose contract has no active row in the contract load of
-- the run reading the charge's load (first day of the month before the run's month).
WITH usage AS (
    SELECT *, strftime(date_trunc('month', CAST(strptime(input_time, '%Y%m%d') AS DATE) + 1) - INTERVAL 1 MONTH, '%Y%m%d') AS contract_load
    FROM sub_usage_charge WHERE telecom_service_id IN ('11', '12', '29')
)
SELECT u.input_time, u.contract_id, COUNT(*) AS rows, CAST(SUM(COALESCE(CASE WHEN regexp_full_match(dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(dom_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ser_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(int_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(int_charge AS DECIMAL(20,6)) END, 0)) AS DECIMAL(31,7)) AS amount
FROM usage u
WHERE NOT EXISTS (SELECT 1 FROM collection_management c
                  WHERE c.input_time = u.contract_load AND c.contract_id = u.contract_id AND c.status = '1')
GROUP BY 1, 2
