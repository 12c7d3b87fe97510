-- Periods with two or more distinct promotion programs at once, found by
-- counting the programs that run in each piece of time between two changes.
WITH grants AS (
    SELECT DISTINCT sub_id, prom_program_code AS program, CAST(sta_datetime AS TIMESTAMP) AS begins,
        COALESCE(CAST(end_datetime AS TIMESTAMP), TIMESTAMP 'infinity') AS ends
    FROM sub_promotion_detail
    WHERE prom_program_code IS NOT NULL AND sta_datetime IS NOT NULL
      AND (end_datetime IS NULL OR end_datetime > sta_datetime)
),
moments AS (
    SELECT sub_id, begins AS moment FROM grants UNION SELECT sub_id, ends FROM grants
),
pieces AS (
    SELECT sub_id, moment, lead(moment) OVER (PARTITION BY sub_id ORDER BY moment) AS until FROM moments
),
stacks AS (
    SELECT p.sub_id, p.moment, p.until, COUNT(DISTINCT g.program) AS stack, list(DISTINCT g.program) AS programs
    FROM pieces p JOIN grants g ON g.sub_id = p.sub_id AND g.begins <= p.moment AND g.ends > p.moment
    GROUP BY p.sub_id, p.moment, p.until HAVING COUNT(DISTINCT g.program) >= 2
),
numbered AS (
    SELECT *, SUM(opens) OVER (PARTITION BY sub_id ORDER BY moment) AS period FROM (
        SELECT *, CASE WHEN lag(until) OVER (PARTITION BY sub_id ORDER BY moment) = moment THEN 0 ELSE 1 END AS opens FROM stacks
    )
)
SELECT sub_id, MIN(moment) AS valid_from, NULLIF(MAX(until), TIMESTAMP 'infinity') AS valid_to,
    MAX(stack) AS peak, list_sort(list_distinct(flatten(list(programs)))) AS programs
FROM numbered GROUP BY sub_id, period
