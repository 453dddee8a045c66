WITH versions AS (
    SELECT nr, workdate, lag(workdate) OVER (PARTITION BY nr ORDER BY workdate) AS previous_workdate
    FROM (SELECT DISTINCT nr, workdate FROM line_deliveries)
), predecessors AS (
    SELECT l.* REPLACE (v.workdate AS workdate)
    FROM versions v
    JOIN (FROM line_deliveries UNION ALL BY NAME FROM transaction_lines) l
      ON l.nr = v.nr AND l.workdate IS NOT DISTINCT FROM v.previous_workdate
), findings AS (
    SELECT *, 'added' AS kind FROM (FROM line_deliveries EXCEPT ALL FROM predecessors)
    UNION ALL SELECT *, 'removed' FROM (FROM predecessors EXCEPT ALL FROM line_deliveries)
    UNION ALL SELECT *, 'before' FROM predecessors
    UNION ALL SELECT *, 'after' FROM line_deliveries
)
SELECT nr, workdate, previous_workdate,
       CASE WHEN count(*) FILTER (kind = 'before') = 0 THEN 'new'
            WHEN count(*) FILTER (kind IN ('added', 'removed')) = 0 THEN 'unchanged'
            ELSE 'changed' END AS status,
       count(*) FILTER (kind = 'added') AS lines_added,
       count(*) FILTER (kind = 'removed') AS lines_removed,
       coalesce(sum(amnt) FILTER (kind = 'after' AND amnttp = 'D'), 0)
           - coalesce(sum(amnt) FILTER (kind = 'before' AND amnttp = 'D'), 0) AS debit_change
FROM versions
JOIN findings USING (nr, workdate)
GROUP BY ALL
