-- February 2024: provisional daily revenue of its dates against its closed usage.
WITH periods AS (
    SELECT * FROM (VALUES ('20240101', '20240131'), ('20240201', '20240229'), ('20240301', '20240331')) t(p, e)
),
contracts AS (
    SELECT input_time AS p, contract_id, substr(pay_area_code, 1, 4) AS province
    FROM collection_management
    WHERE status = '1' AND applied_cycle = input_time AND input_time IN (SELECT p FROM periods)
),
infra AS (
    SELECT pr.p, x.sub_id, x.province FROM (
        SELECT input_time, sub_id, province,
               row_number() OVER (PARTITION BY input_time, sub_id ORDER BY sub_infrastructure_id DESC) AS rn
        FROM sub_infrastructure
    ) x JOIN periods pr ON x.input_time = pr.e
    WHERE x.rn = 1
),
facts AS (
    SELECT input_time AS p, 'usage' AS part, contract_id, sub_id, telecom_service_id,
        1.1 * (COALESCE(CASE WHEN regexp_full_match(dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(dom_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ser_charge AS DECIMAL(20,6)) END, 0)) AS amount
    FROM sub_usage_charge_freeze WHERE input_time = bill_cycle AND input_time IN (SELECT p FROM periods)
    UNION ALL
    SELECT input_time, 'promotion', contract_id, sub_id, telecom_service_id, 1.1 * CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END
    FROM sub_promotion_detail WHERE input_time = bill_cycle AND input_time IN (SELECT p FROM periods)
    UNION ALL
    SELECT input_time, 'adjustment', contract_id, sub_id, telecom_service_id, CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END
    FROM adjustment_detail WHERE input_time = bill_cycle AND input_time IN (SELECT p FROM periods)
),
attributed AS (
    SELECT f.p, f.part,
        CASE WHEN f.telecom_service_id = '5' THEN i.province
             WHEN f.telecom_service_id IN ('11', '12', '29') THEN c.province END AS province_code,
        CASE WHEN f.telecom_service_id = '5' THEN '01'
             WHEN f.telecom_service_id IN ('11', '12', '29') THEN '02' END AS product_code,
        f.amount
    FROM facts f
    LEFT JOIN contracts c ON f.p = c.p AND f.contract_id = c.contract_id
    LEFT JOIN infra i ON f.p = i.p AND f.sub_id = i.sub_id
),
components AS (
    SELECT p, province_code, product_code,
        CASE WHEN part = 'usage' THEN round(SUM(amount)) END AS money_arise,
        CASE WHEN part = 'promotion' THEN SUM(amount) END AS money_promotion,
        CASE WHEN part = 'adjustment' THEN round(SUM(amount)) END AS money_adjustment,
        CAST(NULL AS DECIMAL(38,7)) AS money_allocate
    FROM attributed
    GROUP BY p, part, province_code, product_code
),
pairs AS (
    SELECT COALESCE(a.input_time, b.input_time) AS p,
           COALESCE(a.province, b.province) AS province_code,
           COALESCE(a.telecom_service_id, b.telecom_service_id) AS service,
           COALESCE(CASE WHEN regexp_full_match(a.allocate_value_not_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(a.allocate_value_not_vat AS DECIMAL(20,6)) END, 0)
         + COALESCE(CASE WHEN regexp_full_match(b.reserve_usage_not_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(b.reserve_usage_not_vat AS DECIMAL(20,6)) END, 0)
         + COALESCE(CASE WHEN regexp_full_match(b.prom_reserve_usage_not_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(b.prom_reserve_usage_not_vat AS DECIMAL(20,6)) END, 0) AS amount
    FROM (SELECT * FROM rp_allocate_prepaid WHERE input_time IN (SELECT p FROM periods)) a
    FULL OUTER JOIN (SELECT * FROM rp_allocate_reserve WHERE input_time IN (SELECT p FROM periods)) b
      ON a.input_time = b.input_time AND a.sub_id = b.sub_id
),
allocation AS (
    SELECT p, province_code,
        CASE WHEN service = '5' THEN '01' WHEN service IN ('11', '12', '29') THEN '02' END AS product_code,
        NULL AS money_arise, NULL AS money_promotion, NULL AS money_adjustment,
        round(SUM(amount)) AS money_allocate
    FROM pairs
    GROUP BY 1, 2, 3
),
stacked AS (
    SELECT * FROM components
    UNION ALL
    SELECT p, province_code, product_code, money_arise, money_promotion, money_adjustment, money_allocate FROM allocation
),
closed AS (
    SELECT p, province_code, product_code,
        COALESCE(SUM(money_arise), 0) AS money_arise,
        COALESCE(SUM(money_promotion), 0) AS money_promotion,
        COALESCE(SUM(money_adjustment), 0) AS money_adjustment,
        COALESCE(SUM(money_allocate), 0) AS money_allocate
    FROM stacked
    GROUP BY p, province_code, product_code
),
report AS (
    SELECT CAST(strptime(p, '%Y%m%d') AS DATE) AS date, province_code, product_code,
        CAST(money_arise AS DECIMAL(31,7)) AS money_arise,
        CAST(money_promotion AS DECIMAL(31,7)) AS money_promotion,
        CAST(money_adjustment AS DECIMAL(31,7)) AS money_adjustment,
        CAST(money_allocate AS DECIMAL(31,7)) AS money_allocate,
        CAST(money_arise - money_promotion + money_adjustment + money_allocate AS DECIMAL(31,7)) AS revenue
    FROM closed
),
d_usage AS (
    SELECT *,
        strftime(date_trunc('month', CAST(strptime(input_time, '%Y%m%d') AS DATE) + 1), '%Y%m%d') AS cycle,
        strftime(date_trunc('month', CAST(strptime(input_time, '%Y%m%d') AS DATE) + 1) - INTERVAL 1 MONTH, '%Y%m%d') AS contract_load
    FROM sub_usage_charge WHERE input_time BETWEEN '20240129' AND '20240402'
),
d_infra AS (
    SELECT input_time, sub_id, province FROM (
        SELECT input_time, sub_id, province,
               row_number() OVER (PARTITION BY input_time, sub_id ORDER BY sub_infrastructure_id DESC) AS rn
        FROM sub_infrastructure
    ) WHERE rn = 1
),
d_contracts AS (
    SELECT input_time AS contract_load, contract_id, substr(pay_area_code, 1, 4) AS province
    FROM collection_management WHERE status = '1'
),
d_rows AS (
    SELECT u.input_time, i.province AS province_code, '01' AS product_code, COALESCE(CASE WHEN regexp_full_match(u.dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.dom_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(u.ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.ser_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(u.int_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.int_charge AS DECIMAL(20,6)) END, 0) AS amount
    FROM d_usage u LEFT JOIN d_infra i ON u.input_time = i.input_time AND u.sub_id = i.sub_id
    WHERE u.telecom_service_id = '5' AND u.bill_cycle = u.cycle
    UNION ALL
    SELECT u.input_time, c.province, '02', COALESCE(CASE WHEN regexp_full_match(u.dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.dom_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(u.ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.ser_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(u.int_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(u.int_charge AS DECIMAL(20,6)) END, 0)
    FROM d_usage u LEFT JOIN d_contracts c ON c.contract_load = u.contract_load AND c.contract_id = u.contract_id
    WHERE u.telecom_service_id IN ('11', '12', '29')
),
daily AS (
    SELECT CAST(strptime(input_time, '%Y%m%d') AS DATE) AS date, province_code, product_code,
           CAST(SUM(amount) AS DECIMAL(31,7)) AS revenue
    FROM d_rows GROUP BY 1, 2, 3
),
sides AS (
    SELECT province_code, product_code, revenue AS daily_revenue, 0 AS closed_usage, 0 AS closed_revenue
    FROM daily WHERE date >= DATE '2024-02-01' AND date < DATE '2024-03-01'
    UNION ALL
    SELECT province_code, product_code, 0, money_arise, revenue FROM report WHERE date = DATE '2024-02-01'
)
SELECT province_code, product_code,
    CAST(SUM(daily_revenue) AS DECIMAL(31,7)) AS daily_revenue,
    CAST(SUM(closed_usage) AS DECIMAL(31,7)) AS closed_usage,
    CAST(SUM(closed_revenue) AS DECIMAL(31,7)) AS closed_revenue,
    CAST(SUM(daily_revenue) - SUM(closed_usage) AS DECIMAL(31,7)) AS gap
FROM sides GROUP BY province_code, product_code
