-- Adjustment component of the close for as_of 2024-03-15 (cycle 20240201).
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
grouped AS (
    SELECT province_code, product_code, round(SUM(amount)) AS money_adjustment
    FROM attributed WHERE part = 'adjustment'
    GROUP BY province_code, product_code
)
SELECT DATE '2024-02-01' AS date, province_code, product_code, CAST(money_adjustment AS DECIMAL(31,7)) AS money_adjustment
FROM grouped
