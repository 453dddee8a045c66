SELECT *,
       accid IN ${trade_accounts} AS is_trade,
       accid BETWEEN 15000 AND 15999 AS is_vat,
       accid < 14999 OR (accid > 15999 AND accid NOT IN ${trade_accounts}) AS is_base,
       jrntp IN ('P', 'S') OR (jrntp = 'M' AND nr IN ${coded_memo_numbers}) AS in_scope,
       CASE WHEN amnttp = 'D' THEN coalesce(amnt, 0) ELSE 0 END::DECIMAL(28, 2) AS debit,
       CASE WHEN amnttp = 'C' THEN coalesce(amnt, 0) ELSE 0 END::DECIMAL(28, 2) AS credit
FROM transaction_lines
