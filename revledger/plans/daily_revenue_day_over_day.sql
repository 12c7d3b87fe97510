-- Daily revenue of load 20240314 against the same rules (cycle 20240301,
-- contract load 20240201) applied to load 20240313.
WITH usage AS (
    SELECT * FROM sub_usage_charge WHERE input_time IN ('20240314', '20240313')
),
infra AS (
    SELECT input_time, sub_id, province FROM (
        SELECT input_time, sub_id, province,
               row_number() OVER (PARTITION BY input_time, sub_id ORDER BY sub_infrastructure_id DESC) AS rn
        FROM sub_infrastructure WHERE input_time IN ('20240314', '20240313')
    ) WHERE rn = 1
),
contracts AS (
    SELECT contract_id, substr(pay_area_code, 1, 4) AS province
    FROM collection_management WHERE input_time = '20240201' AND status = '1'
),
rows AS (
    SELECT u.input_time, i.province AS province_code, '01' AS product_code, COALESCE(CASE WHEN regexp_full_match(u.dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.dom_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(u.ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.ser_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(u.int_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.int_charge AS DECIMAL(20,6)) END, 0) AS amount
    FROM usage u LEFT JOIN infra i ON u.input_time = i.input_time AND u.sub_id = i.sub_id
    WHERE u.telecom_service_id = '5' AND u.bill_cycle = '20240301'
    UNION ALL
    SELECT u.input_time, c.province, '02', COALESCE(CASE WHEN regexp_full_match(u.dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.dom_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(u.ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.ser_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(u.int_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.int_charge AS DECIMAL(20,6)) END, 0)
    FROM usage u LEFT JOIN contracts c ON c.contract_id = u.contract_id
    WHERE u.telecom_service_id IN ('11', '12', '29')
),
sides AS (
    SELECT province_code, product_code,
        COALESCE(SUM(amount) FILTER (WHERE input_time = '20240314'), 0) AS prev_day,
        COALESCE(SUM(amount) FILTER (WHERE input_time = '20240313'), 0) AS two_days_ago
    FROM rows GROUP BY 1, 2
)
SELECT province_code, product_code,
    CAST(prev_day AS DECIMAL(31,7)) AS revenue_prev_day,
    CAST(two_days_ago AS DECIMAL(31,7)) AS revenue_two_days_ago,
    CAST(prev_day - two_days_ago AS DECIMAL(31,7)) AS change
FROM sides
