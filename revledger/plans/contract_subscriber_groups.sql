-- Contracts connected through shared subscribers on any usage, frozen usage,
-- promotion or adjustment row: component's smallest contract and its size.
WITH RECURSIVE links AS (
    SELECT DISTINCT contract_id, sub_id FROM (
        SELECT contract_id, sub_id FROM sub_usage_charge
        UNION ALL SELECT contract_id, sub_id FROM sub_usage_charge_freeze
        UNION ALL SELECT contract_id, sub_id FROM sub_promotion_detail
        UNION ALL SELECT contract_id, sub_id FROM adjustment_detail
    ) WHERE contract_id IS NOT NULL AND sub_id IS NOT NULL
),
neighbours AS (
    SELECT DISTINCT a.contract_id AS c1, b.contract_id AS c2
    FROM links a JOIN links b ON a.sub_id = b.sub_id
),
reach(c1, c2) AS (
    SELECT c1, c2 FROM neighbours
    UNION
    SELECT r.c1, n.c2 FROM reach r JOIN neighbours n ON n.c1 = r.c2
),
components AS (
    SELECT c1 AS contract_id, MIN(c2) AS group_id FROM reach GROUP BY c1
)
SELECT c.contract_id, c.group_id,
    (SELECT COUNT(*) FROM components x WHERE x.group_id = c.group_id) AS contracts,
    (SELECT COUNT(DISTINCT l.sub_id) FROM links l JOIN components x ON x.contract_id = l.contract_id
     WHERE x.group_id = c.group_id) AS subscribers
FROM components c
