SELECT nr,
       coalesce(sum(vatamnt) FILTER (is_base AND vatamnttp = 'C'), 0)
           - coalesce(sum(vatamnt) FILTER (is_base AND vatamnttp = 'D'), 0) AS stated_vat,
       coalesce(sum(credit - debit) FILTER (is_vat), 0) AS booked_vat,
       booked_vat - stated_vat AS difference,
       count(DISTINCT accid) FILTER (is_vat) AS vat_account_count
FROM ${classed_lines}
WHERE in_scope
GROUP BY nr
HAVING difference <> 0
