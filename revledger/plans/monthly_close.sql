-- Monthly close for as_of 2024-03-15: cycle and monthly loads 20240201,
-- month-end infrastructure load 20240229. Written as the direct chain of
-- joins over individual rows, contract copies and allocation pairs included.
WITH contracts AS (
    SELECT contract_id, substr(pay_area_code, 1, 4) AS province
    FROM collection_management
    WHERE input_time = '20240201' AND status = '1' AND applied_cycle = '20240201'
),
infra AS (
    SELECT sub_id, province FROM (
        SELECT sub_id, province,
               row_number() OVER (PARTITION BY sub_id ORDER BY sub_infrastructure_id DESC) AS rn
        FROM sub_infrastructure WHERE input_time = '20240229'
    ) WHERE rn = 1
),
facts AS (
    SELECT 'usage' AS part, contract_id, sub_id, telecom_service_id,
        1.1 * (COALESCE(CASE WHEN regexp_full_match(dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(dom_charge AS DECIMAL(20,6)) END, 0)
             + COALESCE(CASE WHEN regexp_full_match(ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ser_charge AS DECIMAL(20,6)) END, 0)) AS amount
    FROM sub_usage_charge_freeze WHERE input_time = '20240201' AND bill_cycle = '20240201'
    UNION ALL
    SELECT 'promotion', contract_id, sub_id, telecom_service_id,
        1.1 * CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END
    FROM sub_promotion_detail WHERE input_time = '20240201' AND bill_cycle = '20240201'
    UNION ALL
    SELECT 'adjustment', contract_id, sub_id, telecom_service_id,
        CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END
    FROM adjustment_detail WHERE input_time = '20240201' AND bill_cycle = '20240201'
),
attributed AS (
    SELECT f.part,
        CASE WHEN f.telecom_service_id = '5' THEN i.province
             WHEN f.telecom_service_id IN ('11', '12', '29') THEN c.province END AS province_code,
        CASE WHEN f.telecom_service_id = '5' THEN '01'
             WHEN f.telecom_service_id IN ('11', '12', '29') THEN '02' END AS product_code,
        f.amount
    FROM facts f
    LEFT JOIN contracts c ON f.contract_id = c.contract_id
    LEFT JOIN infra i ON f.sub_id = i.sub_id
),
components AS (
    SELECT province_code, product_code,
        CASE WHEN part = 'usage' THEN round(SUM(amount)) END AS money_arise,
        CASE WHEN part = 'promotion' THEN SUM(amount) END AS money_promotion,
        CASE WHEN part = 'adjustment' THEN round(SUM(amount)) END AS money_adjustment,
        CAST(NULL AS DECIMAL(38,7)) AS money_allocate
    FROM attributed
    GROUP BY part, province_code, product_code
),
pairs AS (
    SELECT COALESCE(a.province, b.province) AS province_code,
           COALESCE(a.telecom_service_id, b.telecom_service_id) AS service,
           COALESCE(CASE WHEN regexp_full_match(a.allocate_value_not_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(a.allocate_value_not_vat AS DECIMAL(20,6)) END, 0)
         + COALESCE(CASE WHEN regexp_full_match(b.reserve_usage_not_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(b.reserve_usage_not_vat AS DECIMAL(20,6)) END, 0)
         + COALESCE(CASE WHEN regexp_full_match(b.prom_reserve_usage_not_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(b.prom_reserve_usage_not_vat AS DECIMAL(20,6)) END, 0) AS amount
    FROM (SELECT * FROM rp_allocate_prepaid WHERE input_time = '20240201') a
    FULL OUTER JOIN (SELECT * FROM rp_allocate_reserve WHERE input_time = '20240201') b
      ON a.sub_id = b.sub_id
),
allocation AS (
    SELECT province_code,
        CASE WHEN service = '5' THEN '01' WHEN service IN ('11', '12', '29') THEN '02' END AS product_code,
        NULL AS money_arise, NULL AS money_promotion, NULL AS money_adjustment,
        round(SUM(amount)) AS money_allocate
    FROM pairs
    GROUP BY 1, 2
),
stacked AS (
    SELECT * FROM components
    UNION ALL
    SELECT province_code, product_code, money_arise, money_promotion, money_adjustment, money_allocate FROM allocation
),
closed AS (
    SELECT province_code, product_code,
        COALESCE(SUM(money_arise), 0) AS money_arise,
        COALESCE(SUM(money_promotion), 0) AS money_promotion,
        COALESCE(SUM(money_adjustment), 0) AS money_adjustment,
        COALESCE(SUM(money_allocate), 0) AS money_allocate
    FROM stacked
    GROUP BY province_code, product_code
)
SELECT DATE '2024-02-01' AS date, province_code, product_code,
    CAST(money_arise AS DECIMAL(31,7)) AS money_arise,
    CAST(money_promotion AS DECIMAL(31,7)) AS money_promotion,
    CAST(money_adjustment AS DECIMAL(31,7)) AS money_adjustment,
    CAST(money_allocate AS DECIMAL(31,7)) AS money_allocate,
    CAST(money_arise - money_promotion + money_adjustment + money_allocate AS DECIMAL(31,7)) AS revenue
FROM closed
