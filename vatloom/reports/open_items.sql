SELECT custsupid, invref, sum(debit - credit) AS open_amount, min(trdt) AS opened_on,
       DATE '2024-12-31' - opened_on AS age_days,
       CASE WHEN age_days > 365 THEN 'over 365'
            WHEN age_days > 90 THEN '91-365'
            WHEN age_days > 30 THEN '31-90'
            ELSE '0-30' END AS age_band,
       count(DISTINCT nr) AS transaction_count
FROM ${classed_lines}
WHERE is_trade AND custsupid IS NOT NULL AND trdt <= DATE '2024-12-31'
GROUP BY custsupid, invref
HAVING open_amount <> 0
