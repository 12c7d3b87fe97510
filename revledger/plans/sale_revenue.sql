-- Sale revenue for as_of 2024-03-15: sale and shop loads of 20240314, every
-- (line, shop row, catalog listing) match counted, net of discount and VAT.
WITH lines AS (
    SELECT
        CASE WHEN regexp_full_match(sale_trans_date, '[0-9]{8}')
             THEN CAST(try_strptime(sale_trans_date, '%Y%m%d') AS DATE) END AS date,
        shop_id,
        accounting_code,
        COALESCE(CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END, 0) AS amount,
        CASE WHEN regexp_full_match(discount_amount_tax, '-?[0-9]+(\.[0-9]+)?') THEN CAST(discount_amount_tax AS DECIMAL(20,6)) END AS taxed,
        COALESCE(CASE WHEN regexp_full_match(discount_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(discount_amount AS DECIMAL(20,6)) END, 0) AS untaxed,
        COALESCE(CASE WHEN regexp_full_match(price_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(price_vat AS DECIMAL(20,6)) END, 0) AS pct,
        COALESCE(CASE WHEN regexp_full_match(vat_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(vat_amount AS DECIMAL(20,6)) END, 0) AS vat
    FROM rp_daily_revenue
    WHERE input_time = '20240314'
      AND sale_trans_status = '3'
      AND (starts_with(accounting_code, '41.') OR starts_with(accounting_code, '43.')
           OR starts_with(accounting_code, '47.') OR starts_with(accounting_code, '52.')
           OR starts_with(accounting_code, '58.'))
),
codes AS (
    SELECT product_code, unnest(list_distinct(string_split(accounting_code, ';'))) AS code
    FROM product_catalog
),
net AS (
    SELECT l.date, s.province AS province_code, c.product_code,
           l.amount - COALESCE(l.taxed, CAST(round(l.untaxed * (1 + l.pct * 0.01) * 0.5) * 2 AS DECIMAL(20,6))) - l.vat AS net
    FROM lines l
    JOIN shop s ON s.input_time = '20240314' AND s.shop_id = l.shop_id
    JOIN codes c ON c.code = l.accounting_code
)
SELECT date, province_code, product_code, CAST(SUM(net) AS DECIMAL(31,7)) AS revenue
FROM net
GROUP BY date, province_code, product_code
