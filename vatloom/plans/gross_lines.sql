SELECT * EXCLUDE (amnttp, is_trade, is_vat, is_base)
FROM ${signed_lines}
WHERE is_trade AND jrntp <> 'M'
UNION ALL BY NAME
SELECT * FROM ${memo_gross}
