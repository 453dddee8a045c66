WITH numbers AS ${invoice_numbers}, invoices AS (
    SELECT custsupid, coalesce(invoice, invref, docref) AS invref,
           max(trdt) FILTER (is_trade AND saldo > 0) AS invoiced_on,
           sum(saldo) FILTER (is_trade) AS gross, sum(saldo_vat) FILTER (is_base) AS vat
    FROM ${signed_lines} LEFT JOIN numbers ON mentioned = coalesce(invref, docref)
    WHERE jrntp = 'S' AND custsupid IS NOT NULL AND coalesce(invref, docref) IS NOT NULL
      AND trdt <= '2024-12-31'
    GROUP BY 1, 2
), payments AS (
    SELECT custsupid, coalesce(invoice, invref) AS invref, sum(credit - debit) AS paid
    FROM ${classed_lines} LEFT JOIN numbers ON mentioned = invref
    WHERE is_trade AND jrntp IN ('B', 'C') AND trdt <= '2024-12-31'
    GROUP BY 1, 2
)
SELECT custsupid, invref, invoiced_on, gross, vat, gross - coalesce(paid, 0) AS unpaid,
       (invoiced_on + INTERVAL 12 MONTH)::DATE AS claimable_from,
       (((vat * 200)::HUGEINT * (least(unpaid, gross) * 100)::HUGEINT + (gross * 100)::HUGEINT)
        // (gross * 200)::HUGEINT)::DECIMAL(30, 0) * 0.01 AS claimable_vat
FROM invoices
LEFT JOIN payments USING (custsupid, invref)
WHERE gross > 0 AND vat > 0 AND unpaid > 0 AND claimable_from <= '2024-12-31'
