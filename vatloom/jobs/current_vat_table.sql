WITH transaction_lines AS (SELECT * EXCLUDE (workdate) FROM ${current_ledger})
SELECT * FROM ${vat_table}
