SELECT date_trunc('month', trdt)::DATE AS month_start, jrntp, curcode, count(*) AS line_count,
       coalesce(sum(saldo), 0) AS base_local, sum(saldo_vat) AS vat_local,
       sum(saldo_fx) AS base_foreign, coalesce(sum(foreign_vat), 0) AS vat_foreign,
       (sum(abs(saldo_fx)) FILTER (saldo <> 0 AND saldo_fx <> 0))::DOUBLE
           / (sum(abs(saldo)) FILTER (saldo <> 0 AND saldo_fx <> 0))::DOUBLE AS average_rate
FROM ${base_lines_with_foreign_vat}
WHERE curcode <> (SELECT curcode FROM company_header)
GROUP BY ALL
