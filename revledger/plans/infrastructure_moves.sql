-- Subscribers whose resolved province differs between loads 20240229 and 20240331.
WITH resolved AS (
    SELECT input_time, sub_id, sub_infrastructure_id, province FROM (
        SELECT *, row_number() OVER (PARTITION BY input_time, sub_id ORDER BY sub_infrastructure_id DESC) AS rn
        FROM sub_infrastructure WHERE input_time IN ('20240229', '20240331')
    ) WHERE rn = 1
)
SELECT b.sub_id, b.province AS province_before, a.province AS province_after,
       b.sub_infrastructure_id AS id_before, a.sub_infrastructure_id AS id_after
FROM resolved b JOIN resolved a ON a.sub_id = b.sub_id
WHERE b.input_time = '20240229' AND a.input_time = '20240331'
  AND b.province IS DISTINCT FROM a.province
