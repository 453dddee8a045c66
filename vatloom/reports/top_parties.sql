WITH turnovers AS (
    SELECT year(trdt) AS posting_year, jrntp, custsupid, count(DISTINCT nr) AS transaction_count,
           sum(if(jrntp = 'S', debit - credit, credit - debit)) AS turnover
    FROM ${classed_lines}
    WHERE jrntp IN ('P', 'S') AND is_trade AND trdt IS NOT NULL AND custsupid IS NOT NULL
    GROUP BY ALL
)
SELECT posting_year, jrntp, row_number() OVER (ranking ORDER BY turnover DESC, custsupid) AS place,
       custsupid, custsupname, transaction_count, turnover,
       turnover::DOUBLE / nullif(sum(turnover) OVER ranking, 0)::DOUBLE AS turnover_share
FROM turnovers
LEFT JOIN ${settled_parties} USING (custsupid)
WINDOW ranking AS (PARTITION BY posting_year, jrntp)
QUALIFY place <= 20
