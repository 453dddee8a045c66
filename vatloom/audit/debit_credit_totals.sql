SELECT count(*) FILTER (amnttp = 'C') AS credit_lines,
       sum(amnt) FILTER (amnttp = 'C') AS credit_total,
       count(*) FILTER (amnttp = 'D') AS debit_lines,
       sum(amnt) FILTER (amnttp = 'D') AS debit_total
FROM transaction_lines
