WITH bookings AS (
    SELECT nr, custsupid, upper(regexp_replace(invref, '[^A-Za-z0-9]', '', 'g')) AS invoice_key,
           sum(credit - debit) AS gross, min(trdt) AS trdt
    FROM (SELECT DISTINCT * FROM ${classed_lines})
    WHERE jrntp = 'P' AND is_trade AND custsupid IS NOT NULL AND invoice_key <> ''
    GROUP BY ALL
    HAVING gross > 0
)
SELECT *, first(nr) OVER invoice AS original_nr, trdt - first(trdt) OVER invoice AS days_apart
FROM bookings
WINDOW invoice AS (PARTITION BY custsupid, invoice_key, gross ORDER BY trdt NULLS LAST, nr)
QUALIFY nr <> original_nr
