-- Subscribers whose prepaid and reserve rows disagree or exist on one side only.
WITH rows AS (
    SELECT input_time, sub_id, province, telecom_service_id, 1 AS p, 0 AS r FROM rp_allocate_prepaid
    UNION ALL
    SELECT input_time, sub_id, province, telecom_service_id, 0, 1 FROM rp_allocate_reserve
)
SELECT input_time, sub_id, CAST(SUM(p) AS BIGINT) AS prepaid_rows, CAST(SUM(r) AS BIGINT) AS reserve_rows,
    COUNT(DISTINCT province) >= 2 AS province_conflict,
    COUNT(DISTINCT telecom_service_id) >= 2 AS service_conflict
FROM rows GROUP BY 1, 2
