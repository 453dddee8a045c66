WITH judged AS (
    SELECT *,
           CASE WHEN vat_number IS NULL THEN 'missing'
                WHEN NOT regexp_full_match(vat_number, '[A-Z]{2}[A-Z0-9]{2,12}') THEN 'malformed'
                WHEN custbillingcountry <> vat_number[1:2] THEN 'other_country' END AS problem
    FROM ${settled_parties}
)
SELECT custsupid, vat_number, custbillingcountry, problem,
       count(*) AS line_count, sum(credit - debit) AS sales_total
FROM ${classed_lines}
JOIN judged USING (custsupid)
WHERE jrntp = 'S' AND vatperc = 0 AND problem IS NOT NULL
GROUP BY ALL
