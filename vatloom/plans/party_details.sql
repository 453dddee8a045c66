-- Every party, and one row of nulls that stands for unknown parties, beside each company record.
WITH sides AS (
    SELECT *,
           {vat: company_vat_number, id: company_id, country: company_country,
            site: coalesce(company_delivery_country, company_country)} AS company,
           {vat: custtaxregident, id: custsupid, country: custbillingcountry,
            site: coalesce(custtranscountry, custbillingcountry)} AS party,
           {vat: 'Error', id: 'Error', country: 'Error', site: 'Error'} AS nobody,
           CASE custsuptp WHEN 'S' THEN company WHEN 'C' THEN party ELSE nobody END AS buyer,
           CASE custsuptp WHEN 'S' THEN party WHEN 'C' THEN company ELSE nobody END AS seller,
           {address: custbillingstreetname || ' ' || custbillingnumber,
            city: custbillingcity, code: custbillingpostalcode} AS billing,
           if(company_delivery_country IS NULL, billing,
              {address: custtransstreetname || ' ' || custtransnumber,
               city: custtranscity, code: custtranspostalcode}) AS shipping
    FROM (FROM customer_supplier UNION ALL BY NAME SELECT NULL AS custsupid)
    LEFT JOIN ${company_records} ON true
)
SELECT custsupid, company_name, company_currency,
       buyer.vat AS VAT_Buyer_VAT_Registration_Nr, seller.vat AS VAT_Seller_VAT_Registration_Nr,
       buyer.id AS BuyVendor_SellCustomer_Code, seller.id AS PayVendor_BillCustomer_Code,
       custsupname AS PayVendor_BillCustomer_Name,
       billing.address AS PayVendor_BillCustomer_Address,
       billing.city AS PayVendor_BillCustomer_City, billing.code AS PayVendor_BillCustomer_PostCode,
       buyer.country AS PayVendor_BillCustomer_Country,
       buyer.site AS Ship_to_Code,
       if(custsuptp IN ('S', 'C'), custsupname, 'Error') AS Ship_to_Name,
       shipping.address AS Ship_to_Address, shipping.city AS Ship_to_City,
       shipping.code AS Ship_to_PostCode,
       buyer.site AS Ship_to_Country, seller.site AS Ship_From_Country
FROM sides
