WITH lines AS ${classed_lines}, judged AS (
    SELECT *,
           CASE WHEN jrntp IS NULL OR jrntp NOT IN ('P', 'S', 'M') THEN 'other_journal'
                WHEN NOT in_scope THEN 'memo_without_vat'
                WHEN accid IS NULL OR NOT is_base THEN 'not_base_account'
                WHEN nr NOT IN (SELECT nr FROM lines WHERE in_scope AND is_trade)
                    THEN 'no_gross_line'
                ELSE 'included' END AS outcome
    FROM lines
    WHERE vatamnt <> 0
)
SELECT year(trdt) AS posting_year, outcome, count(*) AS line_count,
       count(DISTINCT nr) AS transaction_count, sum(abs(vatamnt)) AS vat_amount
FROM judged
GROUP BY ALL
