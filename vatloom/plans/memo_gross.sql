SELECT nr, jrntp, jrnid, jrndesc, periodnumber, sourceid, trdt, effdate, accid, custsupid,
       vatid, vatperc, vatamnttp, curcode,
       sum(amnt) AS amnt, sum(vatamnt) AS vatamnt, sum(curamnt) AS curamnt,
       sum(saldo) AS saldo, sum(saldo_vat) AS saldo_vat, sum(saldo_fx) AS saldo_fx,
       sum(saldo_vat_fx) AS saldo_vat_fx,
       max(transnr) AS transnr, max(transdesc) AS transdesc,
       max(docref) AS docref, max(invref) AS invref
FROM ${signed_lines}
WHERE is_trade AND jrntp = 'M'
GROUP BY ALL
