SELECT *, NULL::DATE AS workdate
FROM main.transaction_lines
WHERE nr NOT IN (SELECT nr FROM line_deliveries)
UNION ALL
SELECT * FROM line_deliveries QUALIFY workdate = max(workdate) OVER (PARTITION BY nr)
