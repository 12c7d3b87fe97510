-- One row per catalog row and distinct element of its code list, untrimmed.
SELECT product_code, product_name, code AS accounting_code FROM (
    SELECT product_code, product_name,
           unnest(list_distinct(string_split(accounting_code, ';'))) AS code
    FROM product_catalog
)
