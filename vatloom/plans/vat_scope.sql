SELECT * REPLACE (coalesce(vatamnt, 0) AS vatamnt, coalesce(curamnt, 0) AS curamnt)
FROM transaction_lines
WHERE jrntp IN ('P', 'S') OR (jrntp = 'M' AND nr IN ${coded_memo_numbers})
