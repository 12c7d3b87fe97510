-- Final state after merging every contract load oldest first by contract.
WITH latest AS (
    SELECT contract_id, MAX(input_time) AS last_load FROM collection_management GROUP BY contract_id
)
SELECT l.contract_id, l.last_load,
    COALESCE(bool_or(c.status = '1'), false) AS active,
    COALESCE(list_sort(list_distinct(list(c.pay_area_code) FILTER (WHERE c.status = '1' AND c.pay_area_code IS NOT NULL))), []) AS pay_areas
FROM latest l JOIN collection_management c ON c.contract_id = l.contract_id AND c.input_time = l.last_load
GROUP BY l.contract_id, l.last_load
