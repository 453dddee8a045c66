WITH RECURSIVE counts_for(own, above) AS (
    SELECT accid, accid FROM general_ledger
    UNION
    SELECT own, parentaccid FROM counts_for JOIN general_ledger ON accid = above
)
SELECT g.accid, year(trdt) AS posting_year, accdesc,
       count(*) AS line_count, count(DISTINCT own) AS account_count,
       sum(debit) AS debit_total, sum(credit) AS credit_total, sum(debit - credit) AS balance
FROM ${classed_lines} l
JOIN counts_for ON own = l.accid
JOIN general_ledger g ON g.accid = above
GROUP BY ALL
