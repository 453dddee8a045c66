SELECT DISTINCT custsupid, COLUMNS('^(VAT|BuyVendor|PayVendor)_')
FROM ${party_details}
WHERE custsupid IS NOT NULL
