-- Leased-line branch for as_of 2024-03-15: load 20240314, cycle 20240301.
WITH infra AS (
    SELECT sub_id, province FROM (
        SELECT sub_id, province,
               row_number() OVER (PARTITION BY sub_id ORDER BY sub_infrastructure_id DESC) AS rn
        FROM sub_infrastructure WHERE input_time = '20240314'
    ) WHERE rn = 1
)
SELECT DATE '2024-03-14' AS date, i.province AS province_code, '01' AS product_code,
    CAST(SUM(
        COALESCE(CASE WHEN regexp_full_match(u.dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.dom_charge AS DECIMAL(20,6)) END, 0)
      + COALESCE(CASE WHEN regexp_full_match(u.ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.ser_charge AS DECIMAL(20,6)) END, 0)
      + COALESCE(CASE WHEN regexp_full_match(u.int_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.int_charge AS DECIMAL(20,6)) END, 0)
    ) AS DECIMAL(31,7)) AS revenue
FROM sub_usage_charge u LEFT JOIN infra i ON u.sub_id = i.sub_id
WHERE u.input_time = '20240314' AND u.telecom_service_id = '5' AND u.bill_cycle = '20240301'
GROUP BY i.province
