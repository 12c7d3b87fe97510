-- Each shop of load 20240314 followed up its parent links: the root and the
-- number of steps, or broken when a parent is missing or a shop repeats.
WITH RECURSIVE shops AS (
    SELECT shop_id, parent_shop_id FROM shop WHERE input_time = '20240314'
),
walk(start, node, depth, path) AS (
    SELECT shop_id, shop_id, 0, [shop_id] FROM shops
    UNION ALL
    SELECT w.start, s.parent_shop_id, w.depth + 1, list_append(w.path, s.parent_shop_id)
    FROM walk w JOIN shops s ON s.shop_id = w.node
    WHERE s.parent_shop_id IS NOT NULL AND NOT list_contains(w.path, s.parent_shop_id)
),
last AS (
    SELECT start, arg_max(node, depth) AS node, MAX(depth) AS depth FROM walk GROUP BY start
)
SELECT l.start AS shop_id,
    CASE WHEN s.shop_id IS NOT NULL AND s.parent_shop_id IS NULL THEN l.node END AS root_shop_id,
    CASE WHEN s.shop_id IS NOT NULL AND s.parent_shop_id IS NULL THEN CAST(l.depth AS INTEGER) END AS depth,
    NOT (s.shop_id IS NOT NULL AND s.parent_shop_id IS NULL) AS broken
FROM last l LEFT JOIN shops s ON s.shop_id = l.node
