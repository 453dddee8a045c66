WITH records AS (
    SELECT * EXCLUDE (custsupid),
           if(custsupid IN (SELECT custsupid FROM customer_supplier), custsupid, NULL) AS known_id
    FROM ${vat_records}
)
SELECT DISTINCT
       company_name AS CompanyID, RecordID, DocumentID, OrderID, DocumentType, JournalCode,
       JournalName, COLUMNS('^VAT_.*_LocalCurrency$'),
       company_currency AS CurrencyCode_LocalCurrency, COLUMNS('_ForeignCurrency$'),
       VAT_Amount_Deducted, VAT_Percentage, PostingDate_Invoice, DocumentDate_Invoice,
       FinancialYear, TransactionDescription, COST_LedgerAccountCode, VAT_LedgerAccountCode,
       COLUMNS('_Registration_Nr$'), VAT_ItemGroup, VAT_Group, UserID,
       COLUMNS('^(BuyVendor|PayVendor|Ship)_')
FROM records
JOIN ${party_details} ON custsupid IS NOT DISTINCT FROM known_id
