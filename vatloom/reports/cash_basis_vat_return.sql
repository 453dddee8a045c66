-- Whole cents throughout, so that rounding halves away from zero is exact.
WITH numbers AS ${invoice_numbers}, booked AS (
    SELECT custsupid, coalesce(invoice, invref, docref) AS invoice, jrntp, vatid, is_trade, is_base,
           date_trunc('quarter', trdt)::DATE AS booked_in,
           coalesce(saldo * 100, 0)::HUGEINT AS amount, (saldo_vat * 100)::HUGEINT AS vat
    FROM ${signed_lines} LEFT JOIN numbers ON mentioned = coalesce(invref, docref)
), judged AS (
    SELECT *, jrntp <> 'M' AND EXISTS (
        FROM booked g
        WHERE g.is_trade AND g.custsupid = b.custsupid AND g.invoice = b.invoice
          AND g.jrntp = b.jrntp AND g.booked_in <= b.booked_in
    ) AS is_matched
    FROM booked b
), events AS (
    SELECT custsupid, invoice, jrntp, booked_in AS quarter_start,
           if(is_trade, amount, 0) AS gross, 0 AS paid
    FROM judged WHERE is_matched
    UNION ALL
    SELECT custsupid, coalesce(invoice, invref), side, date_trunc('quarter', trdt)::DATE,
           0, (if(side = 'S', credit - debit, debit - credit) * 100)::HUGEINT
    FROM ${classed_lines} LEFT JOIN numbers ON mentioned = invref, (VALUES ('P'), ('S')) v(side)
    WHERE is_trade AND jrntp IN ('B', 'C') AND trdt IS NOT NULL
), states AS (
    SELECT DISTINCT custsupid, invoice, jrntp, quarter_start,
           sum(gross) OVER so_far AS owed, sum(paid) OVER so_far AS received
    FROM events
    WINDOW so_far AS (PARTITION BY custsupid, invoice, jrntp ORDER BY quarter_start)
), codes AS (
    SELECT custsupid, invoice, jrntp, quarter_start, vatid, greatest(abs(owed), 1) AS whole,
           least(greatest(received, least(owed, 0)), greatest(owed, 0)) AS part,
           sum(amount) AS base, sum(vat) AS vat
    FROM states JOIN judged USING (custsupid, invoice, jrntp)
    WHERE is_matched AND is_base AND booked_in <= quarter_start
    GROUP BY ALL
), due AS (
    SELECT *,
           sign(base) * ((2 * abs(base * part) + whole) // (2 * whole)) AS base_due,
           sign(vat) * ((2 * abs(vat * part) + whole) // (2 * whole)) AS vat_due
    FROM codes
), steps AS (
    SELECT quarter_start, jrntp, vatid, 'paid' AS basis,
           base_due - lag(base_due, 1, 0) OVER by_quarter AS base_step,
           vat_due - lag(vat_due, 1, 0) OVER by_quarter AS vat_step
    FROM due
    WINDOW by_quarter AS (PARTITION BY custsupid, invoice, jrntp, vatid ORDER BY quarter_start)
    UNION ALL
    SELECT booked_in, jrntp, vatid, 'unmatched', sum(amount), sum(vat)
    FROM judged WHERE is_base AND NOT is_matched
    GROUP BY custsupid, invoice, booked_in, jrntp, vatid
)
SELECT quarter_start, jrntp, vatid, basis, count(*) AS invoice_count,
       sum(base_step)::DECIMAL(30, 0) * 0.01 AS base_total,
       sum(vat_step)::DECIMAL(30, 0) * 0.01 AS vat_total
FROM steps
WHERE base_step <> 0 OR vat_step <> 0
GROUP BY ALL
