SELECT DISTINCT
       g.custsupid,
       if(regexp_full_match(b.transnr, ' *[+-]?[0-9]+ *'), try_cast(b.transnr AS INTEGER), NULL)
           AS RecordID,
       g.docref AS DocumentID, try_cast(g.nr AS INTEGER) AS OrderID, g.jrntp AS DocumentType,
       g.jrnid AS JournalCode, g.jrndesc AS JournalName,
       g.saldo AS VAT_TotalAmount_LocalCurrency,
       b.saldo::DECIMAL(28, 2) + b.saldo_vat AS VAT_GrossAmount_LocalCurrency,
       b.saldo AS VAT_BaseAmount_LocalCurrency, b.saldo_vat AS VAT_Amount_LocalCurrency,
       g.saldo_fx AS VAT_BaseAmount_ForeignCurrency, b.foreign_vat AS VAT_Amount_ForeignCurrency,
       g.curcode AS CurrencyCode_ForeignCurrency, 0 AS VAT_Amount_Deducted,
       b.vatperc AS VAT_Percentage, g.trdt AS PostingDate_Invoice,
       g.effdate AS DocumentDate_Invoice, year(g.trdt) AS FinancialYear,
       b.transdesc AS TransactionDescription, b.accid AS COST_LedgerAccountCode,
       v.accid AS VAT_LedgerAccountCode, b.vatid AS VAT_ItemGroup,
       (SELECT vatdesc FROM vat_codes WHERE vatid = b.vatid) AS VAT_Group, g.sourceid AS UserID
FROM ${gross_lines} g
LEFT JOIN ${base_lines_with_foreign_vat} b USING (nr)
LEFT JOIN ${vat_lines} v USING (nr)
