-- Open usage of closed cycles whose subscriber has no closed charge in that cycle.
SELECT bill_cycle, sub_id, COUNT(*) AS rows, MIN(input_time) AS first_load, MAX(input_time) AS last_load,
    CAST(SUM(COALESCE(CASE WHEN regexp_full_match(dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(dom_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ser_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(int_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(int_charge AS DECIMAL(20,6)) END, 0)) AS DECIMAL(31,7)) AS amount
FROM sub_usage_charge u
WHERE bill_cycle IN ('20240101', '20240201', '20240301')
  AND NOT EXISTS (SELECT 1 FROM sub_usage_charge_freeze f WHERE f.bill_cycle = u.bill_cycle AND f.sub_id = u.sub_id)
GROUP BY bill_cycle, sub_id
