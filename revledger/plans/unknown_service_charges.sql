-- Closed charges of services outside the reported products.
SELECT input_time, bill_cycle, telecom_service_id,
    COUNT(*) AS rows, COUNT(DISTINCT sub_id) AS subscribers,
    CAST(SUM(COALESCE(CASE WHEN regexp_full_match(dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(dom_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ser_charge AS DECIMAL(20,6)) END, 0)) AS DECIMAL(31,7)) AS amount
FROM sub_usage_charge_freeze
WHERE telecom_service_id IS NULL OR telecom_service_id NOT IN ('5', '11', '12', '29')
GROUP BY 1, 2, 3
