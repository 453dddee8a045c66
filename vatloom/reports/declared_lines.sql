SELECT trdt, direction, kind, returnbox,
       CASE WHEN direction = 'sale' AND jrntp = 'P' THEN -1
            WHEN direction = 'purchase' AND jrntp IN ('S', 'M') THEN -1 ELSE 1 END AS factor,
       factor * saldo AS base,
       CASE WHEN direction = 'purchase' AND kind = 'reverse_charge'
            THEN round(base * assessperc * 0.01, 2) ELSE factor * saldo_vat END AS vat,
       if(direction = 'sale' OR kind = 'reverse_charge', vat, NULL) AS due,
       if(direction = 'purchase', vat, NULL) AS input
FROM ${base_lines}
LEFT JOIN (FROM vat_code_rules WHERE direction IN ('sale', 'purchase')) USING (vatid)
