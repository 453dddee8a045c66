WITH yearly AS (
    SELECT accid, year(trdt) AS posting_year, accdesc,
           sum(if(quarter(trdt) = 1, debit - credit, 0)) AS q1,
           sum(if(quarter(trdt) = 2, debit - credit, 0)) AS q2,
           sum(if(quarter(trdt) = 3, debit - credit, 0)) AS q3,
           sum(if(quarter(trdt) = 4, debit - credit, 0)) AS q4,
           sum(debit - credit) AS year_total
    FROM ${classed_lines}
    LEFT JOIN general_ledger USING (accid)
    WHERE jrntp = 'P' AND trdt IS NOT NULL AND is_base
    GROUP BY ALL
)
SELECT y.*, p.year_total AS previous_total,
       (y.year_total - p.year_total)::DOUBLE / nullif(abs(p.year_total), 0)::DOUBLE AS growth
FROM yearly y
LEFT JOIN yearly p ON p.accid = y.accid AND p.posting_year = y.posting_year - 1
