-- Expected daily and monthly loads without any row.
WITH days AS (
    SELECT strftime(d, '%Y%m%d') AS input_time
    FROM range(DATE '2024-01-29', DATE '2024-04-03', INTERVAL 1 DAY) t(d)
),
daily AS (
    SELECT t.table_name, d.input_time, 'daily' AS cadence
    FROM (VALUES ('sub_usage_charge'), ('sub_infrastructure'), ('rp_daily_revenue'), ('shop')) t(table_name), days d
),
monthly AS (
    SELECT t.table_name, m.input_time, 'monthly' AS cadence
    FROM (VALUES ('sub_usage_charge_freeze'), ('sub_promotion_detail'), ('adjustment_detail'),
                 ('collection_management'), ('rp_allocate_prepaid'), ('rp_allocate_reserve')) t(table_name),
         (VALUES ('20240101'), ('20240201'), ('20240301')) m(input_time)
),
present AS (
    SELECT DISTINCT 'sub_usage_charge' AS table_name, input_time FROM sub_usage_charge
    UNION ALL SELECT DISTINCT 'sub_infrastructure', input_time FROM sub_infrastructure
    UNION ALL SELECT DISTINCT 'rp_daily_revenue', input_time FROM rp_daily_revenue
    UNION ALL SELECT DISTINCT 'shop', input_time FROM shop
    UNION ALL SELECT DISTINCT 'sub_usage_charge_freeze', input_time FROM sub_usage_charge_freeze
    UNION ALL SELECT DISTINCT 'sub_promotion_detail', input_time FROM sub_promotion_detail
    UNION ALL SELECT DISTINCT 'adjustment_detail', input_time FROM adjustment_detail
    UNION ALL SELECT DISTINCT 'collection_management', input_time FROM collection_management
    UNION ALL SELECT DISTINCT 'rp_allocate_prepaid', input_time FROM rp_allocate_prepaid
    UNION ALL SELECT DISTINCT 'rp_allocate_reserve', input_time FROM rp_allocate_reserve
)
SELECT e.table_name, e.input_time, e.cadence
FROM (SELECT * FROM daily UNION ALL SELECT * FROM monthly) e
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.table_name = e.table_name AND p.input_time = e.input_time)
