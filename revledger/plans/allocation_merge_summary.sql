-- Prepaid and reserve rows of load 20240201 paired by subscriber (lone rows
-- kept), summarised per subscriber and merged province and service.
WITH pairs AS (
    SELECT COALESCE(a.sub_id, b.sub_id) AS sub_id,
           COALESCE(a.province, b.province) AS province,
           COALESCE(a.telecom_service_id, b.telecom_service_id) AS telecom_service_id,
           COALESCE(CASE WHEN regexp_full_match(a.allocate_value_not_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(a.allocate_value_not_vat AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(b.reserve_usage_not_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(b.reserve_usage_not_vat AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(b.prom_reserve_usage_not_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(b.prom_reserve_usage_not_vat AS DECIMAL(20,6)) END, 0) AS amount
    FROM (SELECT * FROM rp_allocate_prepaid WHERE input_time = '20240201') a
    FULL OUTER JOIN (SELECT * FROM rp_allocate_reserve WHERE input_time = '20240201') b
      ON a.sub_id = b.sub_id
)
SELECT sub_id, province, telecom_service_id, COUNT(*) AS pairs, CAST(SUM(amount) AS DECIMAL(31,7)) AS money_allocate
FROM pairs GROUP BY 1, 2, 3
