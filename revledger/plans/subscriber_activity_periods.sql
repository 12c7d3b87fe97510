-- Runs of a subscriber's charges, none beginning more than 14 days after the one before.
WITH charges AS (
    SELECT sub_id, CAST(sta_datetime AS TIMESTAMP) AS moment,
        COALESCE(CASE WHEN regexp_full_match(dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(dom_charge AS DECIMAL(20,6)) END, 0)
        + COALESCE(CASE WHEN regexp_full_match(ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ser_charge AS DECIMAL(20,6)) END, 0)
        + COALESCE(CASE WHEN regexp_full_match(int_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(int_charge AS DECIMAL(20,6)) END, 0) AS amount
    FROM sub_usage_charge
),
marked AS (
    SELECT *, CASE WHEN moment - lag(moment) OVER (PARTITION BY sub_id ORDER BY moment) <= INTERVAL 14 DAY THEN 0 ELSE 1 END AS opens FROM charges
),
numbered AS (
    SELECT *, SUM(opens) OVER (PARTITION BY sub_id ORDER BY moment) AS period FROM marked
)
SELECT sub_id, MIN(moment) AS first_charge, MAX(moment) AS last_charge, COUNT(*) AS charges, CAST(SUM(amount) AS DECIMAL(31,7)) AS amount,
    (SELECT MAX(moment) FROM charges) - MAX(moment) > INTERVAL 14 DAY AS ended
FROM numbered GROUP BY sub_id, period
