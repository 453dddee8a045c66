WITH sides AS (
    SELECT *, true AS filed FROM ${vat_return}
    UNION ALL
    SELECT *, false FROM (WITH transaction_lines AS ${current_ledger} FROM ${vat_return})
)
SELECT quarter_start, jrntp, vatid, vatperc,
       sum(if(filed, base_total, 0)) AS base_before, sum(if(filed, 0, base_total)) AS base_after,
       base_after - base_before AS base_change,
       sum(if(filed, vat_total, 0)) AS vat_before, sum(if(filed, 0, vat_total)) AS vat_after,
       vat_after - vat_before AS vat_change
FROM sides
GROUP BY quarter_start, jrntp, vatid, vatperc
HAVING base_change <> 0 OR vat_change <> 0
