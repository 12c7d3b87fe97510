-- Subscribers of load 20240314 whose largest version id is not their latest created one.
WITH rows AS (SELECT * FROM sub_infrastructure WHERE input_time = '20240314'),
by_id AS (
    SELECT sub_id, sub_infrastructure_id, province FROM (
        SELECT *, row_number() OVER (PARTITION BY sub_id ORDER BY sub_infrastructure_id DESC) AS rn FROM rows
    ) WHERE rn = 1
),
by_time AS (
    SELECT sub_id, sub_infrastructure_id, province FROM (
        SELECT *, row_number() OVER (PARTITION BY sub_id ORDER BY create_date DESC NULLS LAST, sub_infrastructure_id DESC) AS rn FROM rows
    ) WHERE rn = 1
)
SELECT i.sub_id, i.sub_infrastructure_id AS id_by_id, t.sub_infrastructure_id AS id_by_time,
       i.province AS province_by_id, t.province AS province_by_time,
       i.province IS DISTINCT FROM t.province AS province_differs
FROM by_id i JOIN by_time t ON i.sub_id = t.sub_id
WHERE i.sub_infrastructure_id <> t.sub_infrastructure_id
