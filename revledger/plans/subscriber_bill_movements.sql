-- Change of bills between successive cycles by what happened to the subscriber.
WITH facts AS (
    SELECT input_time AS cycle, sub_id, 1.1 * (COALESCE(CASE WHEN regexp_full_match(dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(dom_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ser_charge AS DECIMAL(20,6)) END, 0)) AS amount
    FROM sub_usage_charge_freeze WHERE input_time = bill_cycle AND input_time IN ('20240101', '20240201', '20240301')
    UNION ALL
    SELECT input_time, sub_id, -1.1 * COALESCE(CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END, 0) FROM sub_promotion_detail WHERE input_time = bill_cycle AND input_time IN ('20240101', '20240201', '20240301')
    UNION ALL
    SELECT input_time, sub_id, COALESCE(CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END, 0) FROM adjustment_detail WHERE input_time = bill_cycle AND input_time IN ('20240101', '20240201', '20240301')
),
bills AS (SELECT cycle, sub_id, SUM(amount) AS bill FROM facts GROUP BY cycle, sub_id),
steps AS (SELECT * FROM (VALUES ('20240101', '20240201'), ('20240201', '20240301')) t(earlier, later)),
a AS (SELECT later AS cycle, sub_id, bill FROM bills JOIN steps ON cycle = earlier),
b AS (SELECT cycle, sub_id, bill FROM bills JOIN steps ON cycle = later),
beside AS (
    SELECT COALESCE(a.cycle, b.cycle) AS cycle, COALESCE(a.sub_id, b.sub_id) AS sub_id, a.bill AS before, b.bill AS after
    FROM a FULL OUTER JOIN b ON a.cycle = b.cycle AND a.sub_id IS NOT DISTINCT FROM b.sub_id
)
SELECT cycle,
    CASE WHEN sub_id IS NULL THEN 'unknown' WHEN before IS NULL THEN 'started' WHEN after IS NULL THEN 'stopped'
         WHEN after > before THEN 'up' WHEN after < before THEN 'down' ELSE 'same' END AS movement,
    COUNT(sub_id) AS subscribers, CAST(SUM(COALESCE(before, 0)) AS DECIMAL(31,7)) AS bill_before, CAST(SUM(COALESCE(after, 0)) AS DECIMAL(31,7)) AS bill_after,
    CAST(SUM(COALESCE(after, 0)) - SUM(COALESCE(before, 0)) AS DECIMAL(31,7)) AS change
FROM beside GROUP BY 1, 2
