-- Per transaction date over all loads: revenue, its first load and what arrived later.
WITH lines AS (
    SELECT input_time, sale_trans_detail_id, sale_trans_id, shop_id, staff_id, accounting_code,
        CASE WHEN regexp_full_match(sale_trans_date, '[0-9]{8}') THEN CAST(try_strptime(sale_trans_date, '%Y%m%d') AS DATE) END AS date,
        COALESCE(CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END, 0)
        - COALESCE(CASE WHEN regexp_full_match(discount_amount_tax, '-?[0-9]+(\.[0-9]+)?') THEN CAST(discount_amount_tax AS DECIMAL(20,6)) END,
                   CAST(round(COALESCE(CASE WHEN regexp_full_match(discount_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(discount_amount AS DECIMAL(20,6)) END, 0)
                         * (1 + COALESCE(CASE WHEN regexp_full_match(price_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(price_vat AS DECIMAL(20,6)) END, 0) * 0.01) * 0.5) * 2 AS DECIMAL(20,6)))
        - COALESCE(CASE WHEN regexp_full_match(vat_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(vat_amount AS DECIMAL(20,6)) END, 0) AS net_amount
    FROM rp_daily_revenue
    WHERE sale_trans_status = '3'
      AND (starts_with(accounting_code, '41.') OR starts_with(accounting_code, '43.')
           OR starts_with(accounting_code, '47.') OR starts_with(accounting_code, '52.')
           OR starts_with(accounting_code, '58.'))
),
codes AS (
    SELECT product_code, unnest(list_distinct(string_split(accounting_code, ';'))) AS code
    FROM product_catalog
),
matches AS (
    SELECT l.*, s.province AS province_code, c.product_code
    FROM lines l
    JOIN shop s ON s.input_time = l.input_time AND s.shop_id = l.shop_id
    JOIN codes c ON c.code = l.accounting_code
),
per_load AS (
    SELECT date, CAST(strptime(input_time, '%Y%m%d') AS DATE) AS load_date, SUM(net_amount) AS revenue
    FROM matches GROUP BY 1, 2
),
firsts AS (SELECT date, MIN(load_date) AS first_load FROM per_load GROUP BY date)
SELECT p.date, f.first_load, CAST(SUM(p.revenue) AS DECIMAL(31,7)) AS revenue,
    CAST(COALESCE(SUM(p.revenue) FILTER (WHERE p.load_date > f.first_load), 0) AS DECIMAL(31,7)) AS late_revenue,
    COUNT(*) FILTER (WHERE p.load_date > f.first_load) AS late_loads
FROM per_load p JOIN firsts f ON p.date IS NOT DISTINCT FROM f.date
GROUP BY p.date, f.first_load
