WITH history AS (
    SELECT *, NULL::DATE AS workdate FROM transaction_lines
    UNION ALL
    SELECT * FROM line_deliveries
)
SELECT * FROM history h
WHERE NOT EXISTS (
    FROM line_deliveries d
    WHERE d.nr = h.nr AND d.workdate <= '2025-02-03' AND (h.workdate IS NULL OR d.workdate > h.workdate)
)
