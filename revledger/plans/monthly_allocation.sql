-- Allocation component of the close for as_of 2024-03-15 (loads 20240201).
WITH pairs AS (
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
        round(SUM(amount)) AS money_allocate
    FROM pairs
    GROUP BY 1, 2
)
SELECT DATE '2024-02-01' AS date, province_code, product_code, CAST(money_allocate AS DECIMAL(31,7)) AS money_allocate
FROM allocation
