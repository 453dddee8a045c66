WITH scoped AS (
    SELECT * REPLACE (coalesce(vatamnt, 0) AS vatamnt, coalesce(curamnt, 0) AS curamnt),
           CASE WHEN is_trade THEN if(jrntp = 'P', 'C', 'D') ELSE if(jrntp = 'P', 'D', 'C') END
               AS normal_side
    FROM ${classed_lines}
    WHERE in_scope
)
SELECT * EXCLUDE (in_scope, debit, credit, normal_side),
       CASE WHEN accid IS NULL OR amnttp IS NULL OR amnttp NOT IN ('C', 'D') THEN 0
            WHEN amnttp = normal_side THEN amnt
            ELSE -amnt END AS saldo,
       CASE WHEN saldo IS NULL OR vatamnttp IS NULL OR vatamnttp NOT IN ('C', 'D') THEN 0
            WHEN saldo <= 0 THEN -vatamnt
            ELSE vatamnt END AS saldo_vat,
       CASE WHEN saldo <= 0 THEN -curamnt ELSE curamnt END AS saldo_fx,
       saldo_vat::DOUBLE * abs(saldo_fx::DOUBLE / nullif(saldo, 0)::DOUBLE) AS saldo_vat_fx
FROM scoped
