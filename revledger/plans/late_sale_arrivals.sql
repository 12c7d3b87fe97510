-- Lines per load by days from transaction date to load date.
SELECT input_time,
    CAST(CAST(strptime(input_time, '%Y%m%d') AS DATE)
         - CASE WHEN regexp_full_match(sale_trans_date, '[0-9]{8}') THEN CAST(try_strptime(sale_trans_date, '%Y%m%d') AS DATE) END AS INTEGER) AS lag_days,
    COUNT(*) AS lines,
    COUNT(*) FILTER (WHERE sale_trans_status = '3') AS completed_lines
FROM rp_daily_revenue GROUP BY 1, 2
