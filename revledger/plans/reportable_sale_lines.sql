-- Every (line, shop row, catalog row) match the sale report counts in load 20240314.
WITH lines AS (
    SELECT sale_trans_detail_id, shop_id, accounting_code,
        CASE WHEN regexp_full_match(sale_trans_date, '[0-9]{8}')
             THEN CAST(try_strptime(sale_trans_date, '%Y%m%d') AS DATE) END AS date,
        COALESCE(CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END, 0)
        - COALESCE(CASE WHEN regexp_full_match(discount_amount_tax, '-?[0-9]+(\.[0-9]+)?') THEN CAST(discount_amount_tax AS DECIMAL(20,6)) END,
                   CAST(round(COALESCE(CASE WHEN regexp_full_match(discount_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(discount_amount AS DECIMAL(20,6)) END, 0)
                         * (1 + COALESCE(CASE WHEN regexp_full_match(price_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(price_vat AS DECIMAL(20,6)) END, 0) * 0.01) * 0.5) * 2 AS DECIMAL(20,6)))
        - COALESCE(CASE WHEN regexp_full_match(vat_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(vat_amount AS DECIMAL(20,6)) END, 0) AS net_amount
    FROM rp_daily_revenue
    WHERE input_time = '20240314' AND sale_trans_status = '3'
      AND (starts_with(accounting_code, '41.') OR starts_with(accounting_code, '43.')
           OR starts_with(accounting_code, '47.') OR starts_with(accounting_code, '52.')
           OR starts_with(accounting_code, '58.'))
),
codes AS (
    SELECT product_code, unnest(list_distinct(string_split(accounting_code, ';'))) AS code
    FROM product_catalog
)
SELECT l.sale_trans_detail_id, l.shop_id, l.date, s.province AS province_code, c.product_code,
       CAST(l.net_amount AS DECIMAL(31,7)) AS net_amount
FROM lines l
JOIN shop s ON s.input_time = '20240314' AND s.shop_id = l.shop_id
JOIN codes c ON c.code = l.accounting_code
