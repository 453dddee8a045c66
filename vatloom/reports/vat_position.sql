WITH booked AS (
    SELECT accid, date_trunc('month', trdt)::DATE AS month_start, debit, credit
    FROM ${classed_lines}
    WHERE is_vat AND trdt IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM booked
), totals AS (
    SELECT accid, month_start,
           coalesce(sum(credit), 0) AS credit_total, coalesce(sum(debit), 0) AS debit_total
    FROM (SELECT DISTINCT accid, months.month_start FROM booked, months)
    LEFT JOIN booked USING (accid, month_start)
    GROUP BY ALL
)
SELECT *, credit_total - debit_total AS net_payable,
       sum(net_payable) OVER (PARTITION BY accid, year(month_start) ORDER BY month_start)
           AS year_to_date
FROM totals
