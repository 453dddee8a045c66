WITH exported AS ${vat_table}, updated AS ${current_vat_table}
SELECT 'added' AS change, * FROM (FROM updated EXCEPT FROM exported)
UNION ALL
SELECT 'removed' AS change, * FROM (FROM exported EXCEPT FROM updated)
