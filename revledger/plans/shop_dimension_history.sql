-- Runs of each shop's province across the shop loads holding it.
WITH flagged AS (
    SELECT shop_id, input_time, province,
        CASE WHEN lag(province) OVER w IS NOT DISTINCT FROM province
              AND lag(input_time) OVER w IS NOT NULL THEN 0 ELSE 1 END AS new_run
    FROM shop WINDOW w AS (PARTITION BY shop_id ORDER BY input_time)
),
numbered AS (
    SELECT *, SUM(new_run) OVER (PARTITION BY shop_id ORDER BY input_time ROWS UNBOUNDED PRECEDING) AS run
    FROM flagged
),
runs AS (
    SELECT shop_id, run, any_value(province) AS province, MIN(input_time) AS first_load, MAX(input_time) AS last_load
    FROM numbered GROUP BY shop_id, run
)
SELECT shop_id, province, CAST(strptime(first_load, '%Y%m%d') AS DATE) AS valid_from,
    CAST(strptime(lead(first_load) OVER (PARTITION BY shop_id ORDER BY run), '%Y%m%d') AS DATE) AS valid_to,
    CAST(strptime(last_load, '%Y%m%d') AS DATE) AS last_seen
FROM runs
