SELECT date_trunc('quarter', effdate)::DATE AS document_quarter,
       date_trunc('quarter', trdt)::DATE AS posting_quarter,
       jrntp, count(*) AS line_count, count(DISTINCT nr) AS transaction_count,
       coalesce(sum(saldo), 0) AS base_total, sum(saldo_vat) AS vat_total,
       max(trdt - effdate) AS max_delay_days
FROM ${base_lines}
WHERE posting_quarter > document_quarter
GROUP BY ALL
