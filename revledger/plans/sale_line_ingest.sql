-- Sale lines that pass validation (valid yyyyMMdd dates, plain numerals or
-- NULL in the money columns), typed.
SELECT sale_trans_detail_id, sale_trans_id, shop_id, sale_trans_status, accounting_code,
    CAST(strptime(sale_trans_date, '%Y%m%d') AS DATE) AS sale_date,
    CAST(strptime(input_time, '%Y%m%d') AS DATE) AS load_date,
    CAST(amount AS DECIMAL(20,6)) AS amount,
    CAST(discount_amount AS DECIMAL(20,6)) AS discount_amount,
    CAST(discount_amount_tax AS DECIMAL(20,6)) AS discount_amount_tax,
    CAST(vat_amount AS DECIMAL(20,6)) AS vat_amount,
    CAST(price_vat AS DECIMAL(20,6)) AS price_vat
FROM rp_daily_revenue
WHERE regexp_full_match(sale_trans_date, '[0-9]{8}') AND try_strptime(sale_trans_date, '%Y%m%d') IS NOT NULL
  AND regexp_full_match(input_time, '[0-9]{8}') AND try_strptime(input_time, '%Y%m%d') IS NOT NULL
  AND (amount IS NULL OR regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?'))
  AND (discount_amount IS NULL OR regexp_full_match(discount_amount, '-?[0-9]+(\.[0-9]+)?'))
  AND (discount_amount_tax IS NULL OR regexp_full_match(discount_amount_tax, '-?[0-9]+(\.[0-9]+)?'))
  AND (vat_amount IS NULL OR regexp_full_match(vat_amount, '-?[0-9]+(\.[0-9]+)?'))
  AND (price_vat IS NULL OR regexp_full_match(price_vat, '-?[0-9]+(\.[0-9]+)?'))
