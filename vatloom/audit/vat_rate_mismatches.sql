SELECT nr, transnr, jrntp, vatid, amnt, vatperc, vatamnt,
       round(amnt::DECIMAL(28, 2) * vatperc * 0.01, 2) AS expected_vat,
       coalesce(vatamnt, 0) - expected_vat AS difference
FROM transaction_lines
WHERE abs(difference) > 0.01
