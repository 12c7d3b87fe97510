-- How each sale load's discounts were determined.
WITH lines AS (
    SELECT input_time,
        CASE WHEN regexp_full_match(discount_amount_tax, '-?[0-9]+(\.[0-9]+)?') THEN CAST(discount_amount_tax AS DECIMAL(20,6)) END AS taxed,
        CASE WHEN regexp_full_match(discount_amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(discount_amount AS DECIMAL(20,6)) END AS untaxed,
        COALESCE(CASE WHEN regexp_full_match(price_vat, '-?[0-9]+(\.[0-9]+)?') THEN CAST(price_vat AS DECIMAL(20,6)) END, 0) AS pct
    FROM rp_daily_revenue
)
SELECT input_time, COUNT(*) AS lines,
    COUNT(taxed) AS recorded_lines,
    COUNT(*) - COUNT(taxed) AS fallback_lines,
    COUNT(*) FILTER (WHERE taxed = 0 AND untaxed IS NOT NULL AND untaxed <> 0) AS masked_lines,
    CAST(COALESCE(SUM(taxed), 0) AS DECIMAL(31,7)) AS recorded_discount,
    CAST(COALESCE(SUM(CASE WHEN taxed IS NULL THEN CAST(round(COALESCE(untaxed, 0) * (1 + pct * 0.01) * 0.5) * 2 AS DECIMAL(20,6)) END), 0) AS DECIMAL(31,7)) AS fallback_discount
FROM lines GROUP BY input_time
