-- Period keys of the run reading each valid usage load.
WITH loads AS (
    SELECT DISTINCT CAST(try_strptime(input_time, '%Y%m%d') AS DATE) + 1 AS as_of
    FROM sub_usage_charge WHERE regexp_full_match(input_time, '[0-9]{8}')
)
SELECT as_of,
    strftime(as_of - 1, '%Y%m%d') AS prev_day,
    strftime(as_of - 2, '%Y%m%d') AS two_days_ago,
    strftime(date_trunc('month', as_of), '%Y%m%d') AS month_start,
    strftime(date_trunc('month', as_of) - INTERVAL 1 MONTH, '%Y%m%d') AS prev_month_start,
    strftime(date_trunc('month', as_of) - INTERVAL 1 DAY, '%Y%m%d') AS prev_month_end
FROM loads WHERE as_of IS NOT NULL
