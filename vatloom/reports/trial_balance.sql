WITH yearly AS (
    SELECT accid, year(trdt) AS posting_year, accdesc, acctp,
           count(*) AS line_count, sum(debit) AS debit_total, sum(credit) AS credit_total
    FROM ${classed_lines}
    LEFT JOIN general_ledger USING (accid)
    GROUP BY ALL
), opened AS (
    SELECT *,
           if(posting_year IS NULL, NULL, (
               SELECT coalesce(sum(e.debit_total - e.credit_total), 0)
               FROM yearly e
               WHERE e.accid IS NOT DISTINCT FROM y.accid AND e.posting_year < y.posting_year
           )) AS opening_balance
    FROM yearly y
)
SELECT *, opening_balance + debit_total - credit_total AS closing_balance FROM opened
