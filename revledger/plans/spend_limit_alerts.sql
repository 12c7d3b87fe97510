-- First load after which a subscriber's open charges of a cycle exceed 5,000,000.
WITH spent AS (
    SELECT bill_cycle, sub_id, input_time, SUM(COALESCE(CASE WHEN regexp_full_match(dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(dom_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ser_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(int_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(int_charge AS DECIMAL(20,6)) END, 0)) AS amount
    FROM sub_usage_charge GROUP BY ALL
),
running AS (
    SELECT bill_cycle, sub_id, input_time, SUM(amount) OVER (PARTITION BY bill_cycle, sub_id ORDER BY input_time) AS total FROM spent
)
SELECT bill_cycle, sub_id, input_time AS alert_load, CAST(total AS DECIMAL(31,7)) AS total
FROM running WHERE total > 5000000
QUALIFY row_number() OVER (PARTITION BY bill_cycle, sub_id ORDER BY input_time) = 1
