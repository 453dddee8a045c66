SELECT date_trunc('month', trdt)::DATE AS month_start, jrntp, vatid, count(*) AS line_count,
       coalesce(sum(saldo), 0) AS base_total, sum(saldo_vat) AS vat_total
FROM ${base_lines}
GROUP BY ALL
