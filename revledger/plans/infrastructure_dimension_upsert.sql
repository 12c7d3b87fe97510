-- Final state after merging every infrastructure load oldest first by subscriber:
-- the largest-id row of the latest load holding the subscriber.
SELECT sub_id, sub_infrastructure_id, province, input_time AS last_load FROM (
    SELECT *, row_number() OVER (PARTITION BY sub_id ORDER BY input_time DESC, sub_infrastructure_id DESC) AS rn
    FROM sub_infrastructure
) WHERE rn = 1
