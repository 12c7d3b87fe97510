-- Completed sale net amounts of load 20240314 per shop and per shop subtree:
-- a shop's subtree holds every shop whose parent chain reaches it.
WITH RECURSIVE shops AS (
    SELECT shop_id, parent_shop_id FROM shop WHERE input_time = '20240314'
),
walk(start, node, path) AS (
    SELECT shop_id, shop_id, [shop_id] FROM shops
    UNION ALL
    SELECT w.start, s.parent_shop_id, list_append(w.path, s.parent_shop_id)
    FROM walk w JOIN shops s ON s.shop_id = w.node
    WHERE s.parent_shop_id IS NOT NULL AND NOT list_contains(w.path, s.parent_shop_id)
),
pairs AS (
    SELECT DISTINCT w.start AS descendant, w.node AS ancestor
    FROM walk w JOIN shops s ON s.shop_id = w.node
    WHERE w.node <> w.start
),
own AS (
    SELECT s.shop_id, COALESCE(SUM(
        COALESCE(CASE WHEN regexp_full_match(l.amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(l.amount AS DECIMAL(20,6)) END, 0)
        - COALESCE(CASE WHEN regexp_full_match(l.discount_amount_tax, '-?[0-9]+(\.[0-9]+)?') THEN CAST(l.discount_amount_tax AS DECIMAL(20,6)) END,
                   CAST(round(COALESCE(CASE WHEN regexp_full_match(l.discount_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(l.discount_amount AS DECIMAL(20,6)) END, 0)
                         * (1 + COALESCE(CASE WHEN regexp_full_match(l.price_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(l.price_vat AS DECIMAL(20,6)) END, 0) * 0.01) * 0.5) * 2 AS DECIMAL(20,6)))
        - COALESCE(CASE WHEN regexp_full_match(l.vat_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(l.vat_amount AS DECIMAL(20,6)) END, 0)
    ), 0) AS own
    FROM shops s
    LEFT JOIN rp_daily_revenue l
      ON l.shop_id = s.shop_id AND l.input_time = '20240314' AND l.sale_trans_status = '3'
    GROUP BY s.shop_id
)
SELECT o.shop_id, CAST(o.own AS DECIMAL(31,7)) AS own_revenue,
    CAST(o.own + COALESCE((SELECT SUM(d.own) FROM pairs p JOIN own d ON d.shop_id = p.descendant
                           WHERE p.ancestor = o.shop_id), 0) AS DECIMAL(31,7)) AS subtree_revenue
FROM own o
