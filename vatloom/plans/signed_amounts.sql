SELECT nr, transnr, jrntp, trdt, accid, custsupid, amnttp, vatid, curcode,
       saldo, saldo_vat, saldo_fx, saldo_vat_fx
FROM ${signed_lines}
