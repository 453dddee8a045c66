SELECT exportid, count(nr) AS line_count,
       coalesce(sum(debit), 0) AS debit_total, coalesce(sum(credit), 0) AS credit_total,
       line_count - linescount AS line_difference, debit_total - totaldebit AS debit_difference,
       credit_total - totalcredit AS credit_difference,
       line_difference = 0 AND debit_difference = 0 AND credit_difference = 0 AS agrees
FROM transactions_total
LEFT JOIN ${classed_lines} ON nr BETWEEN firstnr AND lastnr
GROUP BY exportid, linescount, totaldebit, totalcredit
