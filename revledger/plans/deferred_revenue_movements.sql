-- Prepaid balances by cycle, province and product, with what moved them.
WITH amounts AS (
    SELECT input_time AS cycle, province AS province_code, CASE WHEN telecom_service_id = '5' THEN '01' WHEN telecom_service_id IN ('11', '12', '29') THEN '02' END AS product_code,
        COALESCE(CASE WHEN regexp_full_match(allocate_value_not_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(allocate_value_not_vat AS DECIMAL(20,6)) END, 0) AS recognised, COALESCE(CASE WHEN regexp_full_match(end_of_cycle_not_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(end_of_cycle_not_vat AS DECIMAL(20,6)) END, 0) AS closing
    FROM (SELECT DISTINCT * FROM rp_allocate_prepaid WHERE input_time IN ('20240101', '20240201', '20240301'))
    UNION ALL
    SELECT input_time, province, CASE WHEN telecom_service_id = '5' THEN '01' WHEN telecom_service_id IN ('11', '12', '29') THEN '02' END, COALESCE(CASE WHEN regexp_full_match(reserve_usage_not_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(reserve_usage_not_vat AS DECIMAL(20,6)) END, 0), COALESCE(CASE WHEN regexp_full_match(end_of_cycle_not_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(end_of_cycle_not_vat AS DECIMAL(20,6)) END, 0)
    FROM (SELECT DISTINCT * FROM rp_allocate_reserve WHERE input_time IN ('20240101', '20240201', '20240301'))
),
steps AS (SELECT * FROM (VALUES ('20240101', '20240201'), ('20240201', '20240301')) t(earlier, later)),
stacked AS (
    SELECT cycle, province_code, product_code, 0 AS opening, recognised, closing FROM amounts
    UNION ALL
    SELECT later, province_code, product_code, closing, 0, 0 FROM amounts JOIN steps ON cycle = earlier
),
summed AS (
    SELECT cycle, province_code, product_code, CASE WHEN cycle <> '20240101' THEN SUM(opening) END AS opening,
        SUM(recognised) AS recognised, SUM(closing) AS closing
    FROM stacked GROUP BY cycle, province_code, product_code
)
SELECT cycle, province_code, product_code, CAST(opening AS DECIMAL(31,7)) AS opening, CAST(recognised AS DECIMAL(31,7)) AS recognised,
    CAST(closing - opening + recognised AS DECIMAL(31,7)) AS other_movements, CAST(closing AS DECIMAL(31,7)) AS closing
FROM summed
