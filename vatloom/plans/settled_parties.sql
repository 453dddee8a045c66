SELECT custsupid, min(custsupname) AS custsupname, min(custsuptp) AS custsuptp,
       min(custbillingcountry) AS custbillingcountry,
       nullif(upper(regexp_replace(min(custtaxregident), '[^A-Za-z0-9]', '', 'g')), '') AS vat_number
FROM customer_supplier
GROUP BY custsupid
