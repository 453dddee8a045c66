SELECT custsupid, custsupname AS written_name,
       translate(
           regexp_replace(COLUMNS(['custsupname', 'custtaxregident', 'custbillingpostalcode']),
                          '[^\p{L}\p{Nd}]', '', 'g'),
           'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
FROM customer_supplier
