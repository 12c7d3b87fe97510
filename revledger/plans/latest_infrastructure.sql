-- Latest record per subscriber in infrastructure load 20240314.
SELECT sub_id, sub_infrastructure_id, province FROM (
    SELECT sub_id, sub_infrastructure_id, province,
           row_number() OVER (PARTITION BY sub_id ORDER BY sub_infrastructure_id DESC) AS rn
    FROM sub_infrastructure WHERE input_time = '20240314'
) WHERE rn = 1
