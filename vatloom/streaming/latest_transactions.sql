WITH newest AS (
    SELECT *, count(DISTINCT workdate) OVER (PARTITION BY nr) AS version_count
    FROM line_deliveries
    QUALIFY workdate = max(workdate) OVER (PARTITION BY nr)
)
SELECT nr, workdate, version_count, count(*) AS line_count,
       coalesce(sum(amnt) FILTER (amnttp = 'D'), 0) AS debit_total,
       coalesce(sum(amnt) FILTER (amnttp = 'C'), 0) AS credit_total,
       coalesce(sum(vatamnt), 0) AS vat_amount
FROM newest
GROUP BY ALL
