WITH boxes AS (
    SELECT date_trunc('quarter', trdt)::DATE AS quarter_start, returnbox, count(*) AS line_count,
           coalesce(sum(base), 0) AS base_total, coalesce(sum(due), 0) AS vat_due,
           coalesce(sum(input), 0) AS vat_input
    FROM ${declared_lines}
    GROUP BY ALL
)
SELECT *, sum(if(returnbox IS NULL, 0, vat_due - vat_input)) OVER (PARTITION BY quarter_start)
              AS quarter_payable
FROM boxes
