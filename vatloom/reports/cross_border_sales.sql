SELECT date_trunc('quarter', trdt)::DATE AS quarter_start, custbillingcountry AS country,
       vat_number, count(DISTINCT custsupid) AS party_count,
       count(DISTINCT nr) AS transaction_count, sum(credit - debit) AS sales_total
FROM ${classed_lines}
JOIN ${settled_parties} USING (custsupid)
WHERE jrntp = 'S' AND vatperc = 0 AND is_base AND custsuptp = 'C'
  AND custbillingcountry <> (SELECT maintaxregistrationcountry FROM company_header)
GROUP BY ALL
