-- Discount and net amount per line of sale load 20240314, whatever its status.
WITH lines AS (
    SELECT sale_trans_detail_id,
        COALESCE(CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END, 0) AS amount,
        CASE WHEN regexp_full_match(discount_amount_tax, '-?[0-9]+(\.[0-9]+)?') THEN CAST(discount_amount_tax AS DECIMAL(20,6)) END AS taxed,
        COALESCE(CASE WHEN regexp_full_match(discount_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(discount_amount AS DECIMAL(20,6)) END, 0) AS untaxed,
        COALESCE(CASE WHEN regexp_full_match(price_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(price_vat AS DECIMAL(20,6)) END, 0) AS pct,
        COALESCE(CASE WHEN regexp_full_match(vat_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(vat_amount AS DECIMAL(20,6)) END, 0) AS vat
    FROM rp_daily_revenue WHERE input_time = '20240314'
),
net AS (
    SELECT sale_trans_detail_id,
           COALESCE(taxed, CAST(round(untaxed * (1 + pct * 0.01) * 0.5) * 2 AS DECIMAL(20,6))) AS discount,
           amount - COALESCE(taxed, CAST(round(untaxed * (1 + pct * 0.01) * 0.5) * 2 AS DECIMAL(20,6))) - vat AS net_amount
    FROM lines
)
SELECT DISTINCT sale_trans_detail_id,
    CAST(discount AS DECIMAL(31,7)) AS discount, CAST(net_amount AS DECIMAL(31,7)) AS net_amount
FROM net
