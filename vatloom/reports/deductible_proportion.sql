WITH years AS (
    SELECT year(trdt) AS posting_year,
           coalesce(sum(base) FILTER (
               direction = 'sale' AND kind IN ('standard', 'reduced', 'zero_rated', 'reverse_charge')
           ), 0) AS taxed_turnover,
           coalesce(sum(base) FILTER (direction = 'sale' AND kind = 'exempt'), 0) AS exempt_turnover,
           coalesce(sum(input) FILTER (returnbox IS NOT NULL), 0) AS input_vat,
           count(*) - count(direction) AS unclassified_lines
    FROM ${declared_lines}
    GROUP BY ALL
), cents AS (
    SELECT *, nullif(greatest((taxed_turnover + exempt_turnover) * 100, 0), 0)::HUGEINT AS whole,
           least(greatest(taxed_turnover * 100, 0)::HUGEINT, whole) AS part
    FROM years
)
SELECT posting_year, taxed_turnover, exempt_turnover, part / whole AS proportion, input_vat,
       (sign(input_vat) * (((abs(input_vat) * 200)::HUGEINT * part + whole) // (2 * whole)))
           ::DECIMAL(30, 0) * 0.01 AS deductible_vat,
       unclassified_lines
FROM cents
