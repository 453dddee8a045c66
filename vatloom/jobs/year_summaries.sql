SELECT FinancialYear, count(*) AS row_count, count(DISTINCT DocumentID) AS document_count,
       count(*) FILTER (BuyVendor_SellCustomer_Code = 'Error') AS error_count,
       coalesce(sum(VAT_BaseAmount_LocalCurrency), 0) AS base_checksum,
       coalesce(sum(VAT_Amount_LocalCurrency), 0) AS vat_checksum
FROM ${vat_table}
GROUP BY FinancialYear
