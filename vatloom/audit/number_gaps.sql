WITH gaps AS (
    SELECT lag(nr) OVER (ORDER BY nr) + 1 AS gap_start, nr - 1 AS gap_end
    FROM (SELECT DISTINCT nr FROM transaction_lines)
    QUALIFY gap_start <= gap_end
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_count,
       count(DISTINCT nr) AS delivered_count
FROM gaps
LEFT JOIN line_deliveries ON nr BETWEEN gap_start AND gap_end
GROUP BY gap_start, gap_end
