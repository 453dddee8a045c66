WITH RECURSIVE cleaned AS ${cleaned_parties}, links(a, b) AS (
    SELECT x.custsupid, y.custsupid FROM cleaned x JOIN cleaned y USING (custtaxregident)
    WHERE length(custtaxregident) >= 8
    UNION
    SELECT x.custsupid, y.custsupid
    FROM cleaned x JOIN cleaned y USING (custsupname, custbillingpostalcode)
    WHERE custsupname <> '' AND custbillingpostalcode <> ''
), reached(custsupid, member) AS (
    SELECT custsupid, custsupid FROM cleaned
    UNION
    SELECT custsupid, b FROM reached JOIN links ON a = member
)
SELECT custsupid, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
