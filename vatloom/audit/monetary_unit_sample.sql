WITH laid_out AS (
    SELECT nr, coalesce(sum(abs(vatamnt)), 0) AS vat_weight,
           sum(vat_weight) OVER (ORDER BY nr) AS cumulative_weight, sum(vat_weight) OVER () AS whole
    FROM transaction_lines
    GROUP BY nr
)
SELECT nr, vat_weight, cumulative_weight, count(*) AS hits
FROM laid_out
JOIN range(1, 201) points(k)
  ON (2 * k - 1) * whole > 400 * (cumulative_weight - vat_weight)
 AND (2 * k - 1) * whole <= 400 * cumulative_weight
GROUP BY ALL
