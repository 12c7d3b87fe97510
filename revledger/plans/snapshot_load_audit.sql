-- Rows, distinct rows and repeated rows per load of each billing table.
SELECT 'sub_usage_charge' AS table_name, input_time, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS repeated_rows
FROM (SELECT *, COUNT(*) AS n FROM sub_usage_charge GROUP BY ALL) GROUP BY input_time
UNION ALL
SELECT 'sub_usage_charge_freeze' AS table_name, input_time, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS repeated_rows
FROM (SELECT *, COUNT(*) AS n FROM sub_usage_charge_freeze GROUP BY ALL) GROUP BY input_time
UNION ALL
SELECT 'sub_promotion_detail' AS table_name, input_time, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS repeated_rows
FROM (SELECT *, COUNT(*) AS n FROM sub_promotion_detail GROUP BY ALL) GROUP BY input_time
UNION ALL
SELECT 'adjustment_detail' AS table_name, input_time, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS repeated_rows
FROM (SELECT *, COUNT(*) AS n FROM adjustment_detail GROUP BY ALL) GROUP BY input_time
UNION ALL
SELECT 'collection_management' AS table_name, input_time, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS repeated_rows
FROM (SELECT *, COUNT(*) AS n FROM collection_management GROUP BY ALL) GROUP BY input_time
UNION ALL
SELECT 'sub_infrastructure' AS table_name, input_time, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS repeated_rows
FROM (SELECT *, COUNT(*) AS n FROM sub_infrastructure GROUP BY ALL) GROUP BY input_time
UNION ALL
SELECT 'rp_allocate_prepaid' AS table_name, input_time, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS repeated_rows
FROM (SELECT *, COUNT(*) AS n FROM rp_allocate_prepaid GROUP BY ALL) GROUP BY input_time
UNION ALL
SELECT 'rp_allocate_reserve' AS table_name, input_time, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS repeated_rows
FROM (SELECT *, COUNT(*) AS n FROM rp_allocate_reserve GROUP BY ALL) GROUP BY input_time
UNION ALL
SELECT 'rp_daily_revenue' AS table_name, input_time, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS repeated_rows
FROM (SELECT *, COUNT(*) AS n FROM rp_daily_revenue GROUP BY ALL) GROUP BY input_time
UNION ALL
SELECT 'shop' AS table_name, input_time, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS repeated_rows
FROM (SELECT *, COUNT(*) AS n FROM shop GROUP BY ALL) GROUP BY input_time
