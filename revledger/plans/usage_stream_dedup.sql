-- Rows read, distinct rows passed on and repeats dropped per usage load.
SELECT input_time, SUM(n) AS rows_in, COUNT(*) AS rows_out, SUM(n) - COUNT(*) AS dropped
FROM (SELECT *, COUNT(*) AS n FROM sub_usage_charge GROUP BY ALL)
GROUP BY input_time
