-- Daily service revenue of every run date from 2024-01-30 to 2024-04-03:
-- each load with its own infrastructure load, open cycle and contract load.
WITH usage AS (
    SELECT *,
        strftime(date_trunc('month', CAST(strptime(input_time, '%Y%m%d') AS DATE) + 1), '%Y%m%d') AS cycle,
        strftime(date_trunc('month', CAST(strptime(input_time, '%Y%m%d') AS DATE) + 1) - INTERVAL 1 MONTH, '%Y%m%d') AS contract_load
    FROM sub_usage_charge WHERE input_time BETWEEN '20240129' AND '20240402'
),
infra AS (
    SELECT input_time, sub_id, province FROM (
        SELECT input_time, sub_id, province,
               row_number() OVER (PARTITION BY input_time, sub_id ORDER BY sub_infrastructure_id DESC) AS rn
        FROM sub_infrastructure
    ) WHERE rn = 1
),
contracts AS (
    SELECT input_time AS contract_load, contract_id, substr(pay_area_code, 1, 4) AS province
    FROM collection_management WHERE status = '1'
),
rows AS (
    SELECT u.input_time, i.province AS province_code, '01' AS product_code, COALESCE(CASE WHEN regexp_full_match(u.dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.dom_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(u.ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.ser_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(u.int_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.int_charge AS DECIMAL(20,6)) END, 0) AS amount
    FROM usage u LEFT JOIN infra i ON u.input_time = i.input_time AND u.sub_id = i.sub_id
    WHERE u.telecom_service_id = '5' AND u.bill_cycle = u.cycle
    UNION ALL
    SELECT u.input_time, c.province, '02', COALESCE(CASE WHEN regexp_full_match(u.dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.dom_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(u.ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.ser_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(u.int_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.int_charge AS DECIMAL(20,6)) END, 0)
    FROM usage u LEFT JOIN contracts c ON c.contract_load = u.contract_load AND c.contract_id = u.contract_id
    WHERE u.telecom_service_id IN ('11', '12', '29')
),
daily AS (
    SELECT CAST(strptime(input_time, '%Y%m%d') AS DATE) AS date, province_code, product_code,
           CAST(SUM(amount) AS DECIMAL(31,7)) AS revenue
    FROM rows GROUP BY 1, 2, 3
)
SELECT * FROM daily
