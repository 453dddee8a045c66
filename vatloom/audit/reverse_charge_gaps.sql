WITH purchases AS (
    SELECT nr, custsupid, custbillingcountry AS country, vatid, min(trdt) AS trdt,
           sum(debit - credit) AS base_total
    FROM ${classed_lines}
    JOIN ${settled_parties} USING (custsupid)
    WHERE jrntp = 'P' AND is_base
      AND custbillingcountry <> (SELECT maintaxregistrationcountry FROM company_header)
    GROUP BY ALL
), booked AS (
    SELECT nr, sum(debit) AS debit, sum(credit) AS credit
    FROM ${classed_lines}
    WHERE jrntp = 'P' AND is_vat
    GROUP BY nr
)
SELECT purchases.*, coalesce(debit, 0) AS vat_debit, coalesce(credit, 0) AS vat_credit,
       CASE WHEN vat_debit <> vat_credit THEN 'one_sided'
            WHEN vat_debit = 0 THEN 'not_assessed' END AS problem
FROM purchases
LEFT JOIN booked USING (nr)
WHERE base_total <> 0 AND problem IS NOT NULL
