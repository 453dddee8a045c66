WITH judged AS (
    SELECT *,
           CASE WHEN custsupid IS NULL THEN 'no_id'
                WHEN custsupid NOT IN (SELECT custsupid FROM customer_supplier) THEN 'unknown_id'
                WHEN custsupid IN (SELECT custsupid FROM customer_supplier
                                   WHERE custsuptp IS NULL OR custsuptp NOT IN ('C', 'S'))
                    THEN 'bad_type' END AS reason
    FROM ${classed_lines}
    WHERE in_scope AND is_trade
)
SELECT custsupid, reason, custsupname, count(*) AS line_count,
       count(DISTINCT nr) AS transaction_count, coalesce(sum(abs(amnt)), 0) AS amount
FROM judged
LEFT JOIN ${settled_parties} USING (custsupid)
WHERE reason IS NOT NULL
GROUP BY ALL
