-- Per-contract statement of cycle 20240201 with distinct subscribers.
WITH facts AS (
    SELECT contract_id, sub_id, 1.1 * (COALESCE(CASE WHEN regexp_full_match(dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(dom_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ser_charge AS DECIMAL(20,6)) END, 0)) AS usage, 0 AS promotion, 0 AS adjustment
    FROM sub_usage_charge_freeze WHERE input_time = '20240201' AND bill_cycle = '20240201'
    UNION ALL
    SELECT contract_id, sub_id, 0, 1.1 * COALESCE(CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END, 0), 0
    FROM sub_promotion_detail WHERE input_time = '20240201' AND bill_cycle = '20240201'
    UNION ALL
    SELECT contract_id, sub_id, 0, 0, COALESCE(CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END, 0)
    FROM adjustment_detail WHERE input_time = '20240201' AND bill_cycle = '20240201'
)
SELECT contract_id, COUNT(DISTINCT sub_id) AS subscribers,
    CAST(SUM(usage) AS DECIMAL(31,7)) AS usage, CAST(SUM(promotion) AS DECIMAL(31,7)) AS promotion,
    CAST(SUM(adjustment) AS DECIMAL(31,7)) AS adjustment,
    CAST(SUM(usage) - SUM(promotion) + SUM(adjustment) AS DECIMAL(31,7)) AS bill
FROM facts GROUP BY contract_id
