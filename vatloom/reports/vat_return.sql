SELECT date_trunc('quarter', trdt)::DATE AS quarter_start, jrntp, vatid, vatperc, vatdesc,
       count(*) AS line_count, coalesce(sum(saldo), 0) AS base_total, sum(saldo_vat) AS vat_total
FROM ${base_lines}
LEFT JOIN vat_codes USING (vatid)
GROUP BY ALL
