-- Corrections per load, cycle and reason; exact repeats counted once in the money.
WITH rows AS (
    SELECT input_time, bill_cycle, reason_id, COUNT(*) AS n FROM adjustment_detail GROUP BY 1, 2, 3
),
distinct_rows AS (
    SELECT DISTINCT * FROM adjustment_detail
),
money AS (
    SELECT input_time, bill_cycle, reason_id,
        COUNT(DISTINCT adjustment_id) AS adjustments,
        COALESCE(SUM(CASE WHEN a < 0 THEN a END), 0) AS credits,
        COALESCE(SUM(CASE WHEN a > 0 THEN a END), 0) AS debits,
        COALESCE(SUM(a), 0) AS net
    FROM (SELECT *, CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END AS a FROM distinct_rows)
    GROUP BY 1, 2, 3
)
SELECT m.input_time, m.bill_cycle, m.reason_id, m.adjustments, r.n AS rows,
    CAST(m.credits AS DECIMAL(31,7)) AS credits, CAST(m.debits AS DECIMAL(31,7)) AS debits,
    CAST(m.net AS DECIMAL(31,7)) AS net
FROM money m JOIN rows r
  ON r.input_time = m.input_time AND r.bill_cycle = m.bill_cycle AND r.reason_id IS NOT DISTINCT FROM m.reason_id
