-- Closed leased-line usage by the newest installation created up to each charge's start.
WITH installations AS (
    SELECT DISTINCT ON (sub_infrastructure_id) sub_infrastructure_id, sub_id, create_date, technology, channel_speed
    FROM sub_infrastructure ORDER BY sub_infrastructure_id, input_time DESC
),
charges AS (
    SELECT row_number() OVER () AS n, bill_cycle, sub_id, sta_datetime,
        1.1 * (COALESCE(CASE WHEN regexp_full_match(dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(dom_charge AS DECIMAL(20,6)) END, 0)
             + COALESCE(CASE WHEN regexp_full_match(ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ser_charge AS DECIMAL(20,6)) END, 0)) AS usage
    FROM sub_usage_charge_freeze
    WHERE telecom_service_id = '5' AND bill_cycle = input_time
),
matched AS (
    SELECT c.*, i.sub_infrastructure_id, i.technology, i.channel_speed,
        row_number() OVER (PARTITION BY c.n ORDER BY i.create_date DESC, i.sub_infrastructure_id DESC) AS place
    FROM charges c LEFT JOIN installations i ON i.sub_id = c.sub_id AND i.create_date <= c.sta_datetime
)
SELECT bill_cycle, sub_infrastructure_id IS NOT NULL AS installed, technology, channel_speed,
    COUNT(*) AS charges, COUNT(DISTINCT sub_id) AS subscribers, CAST(SUM(usage) AS DECIMAL(31,7)) AS usage
FROM matched WHERE place = 1 GROUP BY ALL
