SELECT *,
       concat_ws(',',
           if(jrntp IS NULL OR NOT regexp_full_match(jrntp, '[A-Z]'), 'bad_journal_type', NULL),
           if(trdt IS NULL, 'no_date', NULL),
           if(accid IS NULL, 'no_account', NULL),
           if(amnttp IS NULL OR amnttp NOT IN ('C', 'D'), 'bad_side', NULL),
           if(amnt IS NULL, 'no_amount', NULL),
           if(vatamnt <> 0 AND (vatamnttp IS NULL OR vatamnttp NOT IN ('C', 'D')),
              'bad_vat_side', NULL)) AS reasons
FROM transaction_lines
WHERE reasons <> ''
