-- Subscribers whose month-end province differs between two closes, with their leased-line
-- usage in each: grossed up, once for each active contract row of the cycle, not rounded.
WITH provinces AS (
    SELECT sub_id, substr(input_time, 1, 6) || '01' AS cycle, province FROM (
        SELECT sub_id, input_time, province,
               row_number() OVER (PARTITION BY input_time, sub_id ORDER BY sub_infrastructure_id DESC) AS rn
        FROM sub_infrastructure
        WHERE input_time IN ('20240131', '20240229', '20240331') AND sub_id IS NOT NULL
    ) WHERE rn = 1
),
steps AS (
    SELECT sub_id, lag(cycle) OVER w AS cycle_before, cycle AS cycle_after,
           lag(province) OVER w AS province_before, province AS province_after
    FROM provinces WINDOW w AS (PARTITION BY sub_id ORDER BY cycle)
),
charges AS (
    SELECT u.sub_id, u.input_time AS cycle,
        SUM(1.1 * (COALESCE(CASE WHEN regexp_full_match(dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(dom_charge AS DECIMAL(20,6)) END, 0)
                 + COALESCE(CASE WHEN regexp_full_match(ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ser_charge AS DECIMAL(20,6)) END, 0))) AS amount
    FROM sub_usage_charge_freeze u
    LEFT JOIN collection_management c
        ON c.contract_id = u.contract_id AND c.input_time = u.input_time AND c.status = '1' AND c.applied_cycle = u.input_time
    WHERE u.telecom_service_id = '5' AND u.bill_cycle = u.input_time
      AND u.input_time IN ('20240101', '20240201', '20240301')
    GROUP BY u.sub_id, u.input_time
)
SELECT s.sub_id, s.cycle_before, s.cycle_after, s.province_before, s.province_after,
    CAST(COALESCE(b.amount, 0) AS DECIMAL(31,7)) AS usage_before,
    CAST(COALESCE(a.amount, 0) AS DECIMAL(31,7)) AS usage_after
FROM steps s
LEFT JOIN charges b ON b.sub_id = s.sub_id AND b.cycle = s.cycle_before
LEFT JOIN charges a ON a.sub_id = s.sub_id AND a.cycle = s.cycle_after
WHERE s.cycle_before IS NOT NULL AND s.province_before IS DISTINCT FROM s.province_after
