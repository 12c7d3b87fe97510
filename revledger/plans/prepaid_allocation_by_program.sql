-- Prepaid amounts recognised per load, cycle and prepaid package.
SELECT input_time, bill_cycle, prepaid_code, COUNT(*) AS rows, COUNT(DISTINCT sub_id) AS subscribers,
    CAST(SUM(COALESCE(CASE WHEN regexp_full_match(allocate_value_not_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(allocate_value_not_vat AS DECIMAL(20,6)) END, 0)) AS DECIMAL(31,7)) AS allocated,
    COUNT(*) FILTER (WHERE status = '1') AS active_rows
FROM rp_allocate_prepaid GROUP BY 1, 2, 3
