-- Leased-line charges whose subscriber has no record in the same daily load.
SELECT u.input_time, u.sub_id, COUNT(*) AS rows, CAST(SUM(COALESCE(CASE WHEN regexp_full_match(dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(dom_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ser_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(int_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(int_charge AS DECIMAL(20,6)) END, 0)) AS DECIMAL(31,7)) AS amount
FROM sub_usage_charge u
WHERE u.telecom_service_id = '5'
  AND NOT EXISTS (SELECT 1 FROM sub_infrastructure i WHERE i.input_time = u.input_time AND i.sub_id = u.sub_id)
GROUP BY 1, 2
