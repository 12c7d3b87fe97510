-- Promotions per load, cycle and promotion program.
SELECT input_time, bill_cycle, prom_program_code, COUNT(*) AS rows, COUNT(DISTINCT sub_id) AS subscribers,
    CAST(COALESCE(SUM(CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END), 0) AS DECIMAL(31,7)) AS amount,
    COUNT(*) - COUNT(CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END) AS bad_amounts
FROM sub_promotion_detail GROUP BY 1, 2, 3
