-- Whole cents throughout, so that rounding halves away from zero is exact.
WITH cents AS (
    SELECT *,
           abs(saldo_vat::DECIMAL(28, 2) * 100)::HUGEINT AS v,
           abs(saldo_fx::DECIMAL(28, 2) * 100)::HUGEINT AS f,
           nullif(abs(saldo::DECIMAL(28, 2) * 100)::HUGEINT, 0) AS s
    FROM ${base_lines}
)
SELECT * EXCLUDE (v, f, s),
       (sign(saldo_vat) * ((2 * v * f + s) // (2 * s)))::DECIMAL(30, 0) * 0.01 AS foreign_vat
FROM cents
