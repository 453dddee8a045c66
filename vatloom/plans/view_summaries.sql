SELECT 'main' AS view_name, count(*) AS row_count, count(DISTINCT nr) AS id_count,
       coalesce(sum(saldo), 0) AS amount_total
FROM ${signed_lines}
UNION ALL SELECT 'xg', count(*), count(DISTINCT nr), coalesce(sum(saldo), 0) FROM ${gross_lines}
UNION ALL SELECT 'xa', count(*), count(DISTINCT nr), coalesce(sum(saldo), 0) FROM ${base_lines}
UNION ALL SELECT 'xv', count(*), count(DISTINCT nr), coalesce(sum(saldo), 0) FROM ${vat_lines}
UNION ALL SELECT 'cus', count(*), count(DISTINCT custsupid), NULL FROM customer_supplier
UNION ALL SELECT 'vatc', count(*), count(DISTINCT vatid), NULL FROM vat_codes
UNION ALL SELECT 'gl', count(*), count(DISTINCT accid), NULL FROM general_ledger
UNION ALL
SELECT 'head', count(*), count(DISTINCT custsupid), NULL
FROM company_header JOIN customer_supplier ON custsupname = maincompanyname
UNION ALL
SELECT 'vat_table', count(*), count(DISTINCT OrderID), coalesce(sum(VAT_BaseAmount_LocalCurrency), 0)
FROM ${vat_table}
