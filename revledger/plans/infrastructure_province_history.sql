-- Runs of each subscriber's resolved province across the loads holding it.
WITH resolved AS (
    SELECT input_time, sub_id, province FROM (
        SELECT input_time, sub_id, province,
               row_number() OVER (PARTITION BY input_time, sub_id ORDER BY sub_infrastructure_id DESC) AS rn
        FROM sub_infrastructure
    ) WHERE rn = 1
),
flagged AS (
    SELECT *, CASE WHEN lag(province) OVER w IS NOT DISTINCT FROM province
                    AND lag(input_time) OVER w IS NOT NULL THEN 0 ELSE 1 END AS new_run
    FROM resolved WINDOW w AS (PARTITION BY sub_id ORDER BY input_time)
),
numbered AS (
    SELECT *, SUM(new_run) OVER (PARTITION BY sub_id ORDER BY input_time ROWS UNBOUNDED PRECEDING) AS run
    FROM flagged
),
runs AS (
    SELECT sub_id, run, any_value(province) AS province, MIN(input_time) AS first_load
    FROM numbered GROUP BY sub_id, run
)
SELECT sub_id, province, CAST(strptime(first_load, '%Y%m%d') AS DATE) AS valid_from,
    CAST(strptime(lead(first_load) OVER (PARTITION BY sub_id ORDER BY run), '%Y%m%d') AS DATE) AS valid_to
FROM runs
