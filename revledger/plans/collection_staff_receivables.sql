-- Bills of cycle 20240201 by collection staff; a contract counts for each of its staff.
WITH facts AS (
    SELECT input_time AS cycle, contract_id, 1.1 * (COALESCE(CASE WHEN regexp_full_match(dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(dom_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ser_charge AS DECIMAL(20,6)) END, 0)) AS amount
    FROM sub_usage_charge_freeze WHERE input_time = bill_cycle AND input_time IN ('20240201')
    UNION ALL
    SELECT input_time, contract_id, -1.1 * COALESCE(CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END, 0) FROM sub_promotion_detail WHERE input_time = bill_cycle AND input_time IN ('20240201')
    UNION ALL
    SELECT input_time, contract_id, COALESCE(CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END, 0) FROM adjustment_detail WHERE input_time = bill_cycle AND input_time IN ('20240201')
),
bills AS (SELECT contract_id, SUM(amount) AS bill FROM facts GROUP BY contract_id),
staff AS (
    SELECT DISTINCT contract_id, collection_staff_id FROM collection_management
    WHERE input_time = '20240201' AND applied_cycle = '20240201' AND status = '1' AND collection_staff_id IS NOT NULL
),
assigned AS (
    SELECT b.contract_id, b.bill, s.collection_staff_id,
        (SELECT COUNT(*) FROM staff t WHERE t.contract_id = b.contract_id) AS n
    FROM bills b LEFT JOIN staff s ON b.contract_id = s.contract_id
)
SELECT collection_staff_id, COUNT(DISTINCT contract_id) AS contracts, CAST(SUM(bill) AS DECIMAL(31,7)) AS amount_due,
    CAST(SUM(CASE WHEN n > 1 THEN bill ELSE 0 END) AS DECIMAL(31,7)) AS shared_amount
FROM assigned GROUP BY collection_staff_id
