SELECT * FROM transaction_lines WHERE jrntp = 'M' AND nr IN ${coded_memo_numbers}
