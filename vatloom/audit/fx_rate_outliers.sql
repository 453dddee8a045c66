SELECT nr, transnr, trdt, curcode, amnt, curamnt, abs(curamnt::DOUBLE / amnt::DOUBLE) AS rate,
       median(rate) OVER (PARTITION BY curcode, date_trunc('month', trdt)) AS median_rate
FROM ${classed_lines}
WHERE is_trade AND trdt IS NOT NULL AND amnt <> 0 AND curamnt <> 0
  AND curcode <> (SELECT curcode FROM company_header)
QUALIFY abs(rate - median_rate) > 0.1 * median_rate
