WITH different AS (SELECT nr, count(*) AS n FROM (SELECT DISTINCT * FROM transaction_lines) GROUP BY nr)
SELECT nr, count(*) AS line_count,
       line_count - count(amnt) FILTER (amnttp IN ('C', 'D')) AS unusable_lines,
       line_count - n AS repeated_lines, sum(debit) AS debit_total, sum(credit) AS credit_total,
       debit_total - credit_total AS difference
FROM ${classed_lines}
JOIN different USING (nr)
GROUP BY nr, n
HAVING difference <> 0 OR unusable_lines > 0
