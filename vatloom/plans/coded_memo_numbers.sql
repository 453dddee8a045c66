SELECT DISTINCT nr FROM transaction_lines WHERE jrntp = 'M' AND vatid IS NOT NULL
