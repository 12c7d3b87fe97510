-- Private-channel branch for as_of 2024-03-15: load 20240314, contract load 20240201.
WITH contracts AS (
    SELECT contract_id, substr(pay_area_code, 1, 4) AS province
    FROM collection_management WHERE input_time = '20240201' AND status = '1'
)
SELECT DATE '2024-03-14' AS date, c.province AS province_code, '02' AS product_code,
    CAST(SUM(
        COALESCE(CASE WHEN regexp_full_match(u.dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.dom_charge AS DECIMAL(20,6)) END, 0)
      + COALESCE(CASE WHEN regexp_full_match(u.ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.ser_charge AS DECIMAL(20,6)) END, 0)
      + COALESCE(CASE WHEN regexp_full_match(u.int_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.int_charge AS DECIMAL(20,6)) END, 0)
    ) AS DECIMAL(31,7)) AS revenue
FROM sub_usage_charge u LEFT JOIN contracts c ON u.contract_id = c.contract_id
WHERE u.input_time = '20240314' AND u.telecom_service_id IN ('11', '12', '29')
GROUP BY c.province
