-- Daily service revenue for as_of 2024-03-15: usage and infrastructure loads
-- of 20240314, contract load 20240201, open cycle 20240301.
WITH usage AS (
    SELECT sub_id, contract_id, telecom_service_id, bill_cycle,
        COALESCE(CASE WHEN regexp_full_match(dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(dom_charge AS DECIMAL(20,6)) END, 0)
      + COALESCE(CASE WHEN regexp_full_match(ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ser_charge AS DECIMAL(20,6)) END, 0)
      + COALESCE(CASE WHEN regexp_full_match(int_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(int_charge AS DECIMAL(20,6)) END, 0) AS amount
    FROM sub_usage_charge
    WHERE input_time = '20240314'
),
infra AS (
    SELECT sub_id, province FROM (
        SELECT sub_id, province,
               row_number() OVER (PARTITION BY sub_id ORDER BY sub_infrastructure_id DESC) AS rn
        FROM sub_infrastructure WHERE input_time = '20240314'
    ) WHERE rn = 1
),
contracts AS (
    SELECT contract_id, substr(pay_area_code, 1, 4) AS province
    FROM collection_management
    WHERE input_time = '20240201' AND status = '1'
),
rows AS (
    SELECT i.province AS province_code, '01' AS product_code, u.amount
    FROM usage u LEFT JOIN infra i ON u.sub_id = i.sub_id
    WHERE u.telecom_service_id = '5' AND u.bill_cycle = '20240301'
    UNION ALL
    SELECT c.province AS province_code, '02' AS product_code, u.amount
    FROM usage u LEFT JOIN contracts c ON u.contract_id = c.contract_id
    WHERE u.telecom_service_id IN ('11', '12', '29')
)
SELECT DATE '2024-03-14' AS date, province_code, product_code,
       CAST(SUM(amount) AS DECIMAL(31,7)) AS revenue
FROM rows
GROUP BY province_code, product_code
