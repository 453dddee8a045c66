SELECT jrnid, date_trunc('month', trdt)::DATE AS month_start, count(*) AS line_count,
       sum(debit) AS debit_total, sum(credit) AS credit_total, sum(debit - credit) AS difference
FROM ${classed_lines}
GROUP BY ALL
