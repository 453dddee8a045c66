WITH positions AS (
    SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE customer_supplier)
), differing AS (
    SELECT custsupid, column_name
    FROM customer_supplier
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (custsupid))))
    GROUP BY ALL
    HAVING count(DISTINCT [cell]) > 1
)
SELECT custsupid, count(*) AS row_count, count(DISTINCT p) AS version_count,
       (SELECT string_agg(column_name, ',' ORDER BY position)
        FROM differing d JOIN positions USING (column_name)
        WHERE d.custsupid = p.custsupid) AS differing_columns,
       (SELECT count(DISTINCT nr) FROM transaction_lines l WHERE l.custsupid = p.custsupid)
           AS transaction_count
FROM customer_supplier p
GROUP BY custsupid
HAVING row_count > 1
