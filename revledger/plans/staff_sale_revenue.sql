-- Completed lines at known shops per transaction date and staff member, over all loads.
WITH lines AS (
    SELECT input_time, shop_id, staff_id, sale_trans_id,
        CASE WHEN regexp_full_match(sale_trans_date, '[0-9]{8}') THEN CAST(try_strptime(sale_trans_date, '%Y%m%d') AS DATE) END AS date,
        COALESCE(CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END, 0)
        - COALESCE(CASE WHEN regexp_full_match(discount_amount_tax, '-?[0-9]+(\.[0-9]+)?') THEN CAST(discount_amount_tax AS DECIMAL(20,6)) END,
                   CAST(round(COALESCE(CASE WHEN regexp_full_match(discount_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(discount_amount AS DECIMAL(20,6)) END, 0)
                         * (1 + COALESCE(CASE WHEN regexp_full_match(price_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(price_vat AS DECIMAL(20,6)) END, 0) * 0.01) * 0.5) * 2 AS DECIMAL(20,6)))
        - COALESCE(CASE WHEN regexp_full_match(vat_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(vat_amount AS DECIMAL(20,6)) END, 0) AS net_amount
    FROM rp_daily_revenue WHERE sale_trans_status = '3'
)
SELECT date, staff_id, COUNT(*) AS lines, COUNT(DISTINCT sale_trans_id) AS transactions,
       CAST(SUM(net_amount) AS DECIMAL(31,7)) AS revenue
FROM lines l
WHERE EXISTS (SELECT 1 FROM shop s WHERE s.input_time = l.input_time AND s.shop_id = l.shop_id)
GROUP BY date, staff_id
