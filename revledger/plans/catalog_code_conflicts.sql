-- Non-empty codes listed on two or more catalog rows.
WITH codes AS (
    SELECT product_code, unnest(list_distinct(string_split(accounting_code, ';'))) AS code
    FROM product_catalog
)
SELECT code AS accounting_code, COUNT(*) AS catalog_rows,
       list_sort(list_distinct(list(product_code))) AS product_codes
FROM codes WHERE code <> ''
GROUP BY code HAVING COUNT(*) >= 2
