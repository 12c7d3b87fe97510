-- The twenty contracts with the largest closed usage of cycle 20240201.
WITH per_contract AS (
    SELECT contract_id, SUM(COALESCE(CASE WHEN regexp_full_match(dom_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(dom_charge AS DECIMAL(20,6)) END, 0) + COALESCE(CASE WHEN regexp_full_match(ser_charge, '-?[0-9]+(\.[0-9]+)?') THEN CAST(ser_charge AS DECIMAL(20,6)) END, 0)) AS amount, COUNT(*) AS rows
    FROM sub_usage_charge_freeze
    WHERE input_time = '20240201' AND bill_cycle = '20240201' AND contract_id IS NOT NULL
    GROUP BY contract_id
)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, contract_id ASC) AS INTEGER) AS rank,
       contract_id, CAST(amount AS DECIMAL(31,7)) AS amount, rows
FROM per_contract
ORDER BY amount DESC, contract_id ASC
LIMIT 20
