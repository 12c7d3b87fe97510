-- Province runs of each shop that changed province, with the sale revenue of the
-- shop's loads in each run: completed lines on the allow-list, every catalog match counted.
WITH flagged AS (
    SELECT shop_id, input_time, province,
        CASE WHEN lag(province) OVER w IS NOT DISTINCT FROM province
              AND lag(input_time) OVER w IS NOT NULL THEN 0 ELSE 1 END AS new_run
    FROM shop WINDOW w AS (PARTITION BY shop_id ORDER BY input_time)
),
numbered AS (
    SELECT *, SUM(new_run) OVER (PARTITION BY shop_id ORDER BY input_time ROWS UNBOUNDED PRECEDING) AS run
    FROM flagged
),
runs AS (
    SELECT shop_id, run, any_value(province) AS province, MIN(input_time) AS first_load
    FROM numbered GROUP BY shop_id, run
),
spans AS (
    SELECT shop_id, province, CAST(try_strptime(first_load, '%Y%m%d') AS DATE) AS valid_from,
        CAST(try_strptime(lead(first_load) OVER (PARTITION BY shop_id ORDER BY run), '%Y%m%d') AS DATE) AS valid_to
    FROM runs
),
moved AS (
    SELECT * FROM spans WHERE shop_id IN (SELECT shop_id FROM spans GROUP BY shop_id HAVING COUNT(*) > 1)
),
codes AS (
    SELECT product_code, unnest(list_distinct(string_split(accounting_code, ';'))) AS code
    FROM product_catalog
),
lines AS (
    SELECT input_time, shop_id, accounting_code,
        COALESCE(CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END, 0) AS amount,
        CASE WHEN regexp_full_match(discount_amount_tax, '-?[0-9]+(\.[0-9]+)?') THEN CAST(discount_amount_tax AS DECIMAL(20,6)) END AS taxed,
        COALESCE(CASE WHEN regexp_full_match(discount_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(discount_amount AS DECIMAL(20,6)) END, 0) AS untaxed,
        COALESCE(CASE WHEN regexp_full_match(price_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(price_vat AS DECIMAL(20,6)) END, 0) AS pct,
        COALESCE(CASE WHEN regexp_full_match(vat_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(vat_amount AS DECIMAL(20,6)) END, 0) AS vat
    FROM rp_daily_revenue
    WHERE sale_trans_status = '3'
      AND (starts_with(accounting_code, '41.') OR starts_with(accounting_code, '43.')
           OR starts_with(accounting_code, '47.') OR starts_with(accounting_code, '52.')
           OR starts_with(accounting_code, '58.'))
),
booked AS (
    SELECT l.shop_id, CAST(try_strptime(l.input_time, '%Y%m%d') AS DATE) AS load_date,
        l.amount - COALESCE(l.taxed, CAST(round(l.untaxed * (1 + l.pct * 0.01) * 0.5) * 2 AS DECIMAL(20,6))) - l.vat AS net
    FROM lines l
    JOIN codes c ON c.code = l.accounting_code
    JOIN shop s ON s.shop_id = l.shop_id AND s.input_time = l.input_time
)
SELECT m.shop_id, m.province, m.valid_from, m.valid_to,
    COUNT(DISTINCT b.load_date) AS sale_loads,
    CAST(COALESCE(SUM(b.net), 0) AS DECIMAL(31,7)) AS revenue
FROM moved m
LEFT JOIN booked b ON b.shop_id = m.shop_id AND b.load_date >= m.valid_from
    AND (m.valid_to IS NULL OR b.load_date < m.valid_to)
GROUP BY m.shop_id, m.province, m.valid_from, m.valid_to
