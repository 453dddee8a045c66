WITH sides AS (
    SELECT 'C' AS amnttp, count(*) AS line_count, sum(amnt) AS line_total,
           (SELECT sum(totalcredit) FROM transactions_total) AS declared_total
    FROM transaction_lines l WHERE l.amnttp = 'C'
    UNION ALL
    SELECT 'D', count(*), sum(amnt), (SELECT sum(totaldebit) FROM transactions_total)
    FROM transaction_lines l WHERE l.amnttp = 'D'
)
SELECT *, line_total - declared_total AS difference, coalesce(difference = 0, false) AS agrees
FROM sides
