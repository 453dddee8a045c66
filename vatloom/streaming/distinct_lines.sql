SELECT DISTINCT * FROM transaction_lines
