-- Open charges filed under another cycle than their load's month.
SELECT input_time, bill_cycle,
    CASE WHEN bill_cycle < substr(input_time, 1, 6) || '01' THEN 'late' ELSE 'early' END AS direction,
    COUNT(*) AS rows,
    CAST(SUM(COALESCE(CASE WHEN regexp_full_match(dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(dom_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ser_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(int_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(int_charge AS DECIMAL(20,6)) END, 0)) AS DECIMAL(31,7)) AS amount
FROM sub_usage_charge
WHERE bill_cycle <> substr(input_time, 1, 6) || '01'
GROUP BY 1, 2, 3
