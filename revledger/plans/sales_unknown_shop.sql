-- Lines whose shop has no row in the shop load of the same day.
SELECT input_time, shop_id, COUNT(*) AS lines,
    CAST(SUM(COALESCE(CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END, 0)) AS DECIMAL(31,7)) AS amount
FROM rp_daily_revenue l
WHERE NOT EXISTS (SELECT 1 FROM shop s WHERE s.input_time = l.input_time AND s.shop_id = l.shop_id)
GROUP BY input_time, shop_id
