SELECT DISTINCT
       maincompanyname AS company_name, curcode AS company_currency,
       maintaxregident AS company_vat_number, maintaxregistrationcountry AS company_country,
       custsupid AS company_id, custtranscountry AS company_delivery_country
FROM company_header
JOIN customer_supplier ON custsupname = maincompanyname
