SELECT nr, count(*) FILTER (is_trade) AS gross_line_count,
       count(*) FILTER (is_base) AS base_line_count,
       coalesce(sum(saldo) FILTER (is_trade), 0) AS gross_total,
       coalesce(sum(saldo) FILTER (is_base), 0) AS base_total,
       coalesce(sum(saldo_vat) FILTER (is_base), 0) AS vat_total,
       gross_total - base_total - vat_total AS difference
FROM ${signed_lines}
GROUP BY nr
HAVING gross_line_count > 0 AND difference <> 0
