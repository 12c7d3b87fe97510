-- Allowed codes on completed lines that no catalog row lists.
WITH codes AS (
    SELECT unnest(string_split(accounting_code, ';')) AS code FROM product_catalog
)
SELECT accounting_code, COUNT(*) AS lines,
    CAST(SUM(COALESCE(CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DECIMAL(20,6)) END, 0)) AS DECIMAL(31,7)) AS amount
FROM rp_daily_revenue
WHERE sale_trans_status = '3' AND (starts_with(accounting_code, '41.') OR starts_with(accounting_code, '43.')
           OR starts_with(accounting_code, '47.') OR starts_with(accounting_code, '52.')
           OR starts_with(accounting_code, '58.'))
  AND accounting_code NOT IN (SELECT code FROM codes)
GROUP BY accounting_code
