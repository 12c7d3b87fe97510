-- Open usage per load, service and billing cycle.
SELECT input_time, telecom_service_id, bill_cycle,
    COUNT(*) AS rows, COUNT(DISTINCT sub_id) AS subscribers, COUNT(DISTINCT contract_id) AS contracts,
    CAST(SUM(COALESCE(CASE WHEN regexp_full_match(dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(dom_charge AS DECIMAL(20,6)) END, 0)) AS DECIMAL(31,7)) AS dom,
    CAST(SUM(COALESCE(CASE WHEN regexp_full_match(ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ser_charge AS DECIMAL(20,6)) END, 0)) AS DECIMAL(31,7)) AS ser,
    CAST(SUM(COALESCE(CASE WHEN regexp_full_match(int_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(int_charge AS DECIMAL(20,6)) END, 0)) AS DECIMAL(31,7)) AS int,
    COUNT(*) FILTER (WHERE (dom_charge IS NOT NULL AND NOT regexp_full_match(dom_charge, '-?[0-9]+(\.[0-9]+)?'))
                        OR (ser_charge IS NOT NULL AND NOT regexp_full_match(ser_charge, '-?[0-9]+(\.[0-9]+)?'))
                        OR (int_charge IS NOT NULL AND NOT regexp_full_match(int_charge, '-?[0-9]+(\.[0-9]+)?'))) AS bad_money
FROM sub_usage_charge GROUP BY 1, 2, 3
