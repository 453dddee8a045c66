WITH orphans AS (
    SELECT 'custsupid' AS column_name, custsupid AS missing_value, nr, amnt, trdt
    FROM transaction_lines ANTI JOIN customer_supplier USING (custsupid)
    UNION ALL
    SELECT 'vatid', vatid, nr, amnt, trdt FROM transaction_lines ANTI JOIN vat_codes USING (vatid)
    UNION ALL
    SELECT 'accid', accid::VARCHAR, nr, amnt, trdt
    FROM transaction_lines ANTI JOIN general_ledger USING (accid)
)
SELECT column_name, missing_value, count(*) AS line_count, count(DISTINCT nr) AS transaction_count,
       coalesce(sum(abs(amnt)), 0) AS amount, min(trdt) AS first_date, max(trdt) AS last_date
FROM orphans
WHERE missing_value IS NOT NULL
GROUP BY ALL
