WITH routes AS (
    SELECT custsupid AS id, Ship_From_Country AS origin, Ship_to_Country AS destination
    FROM ${ship_fields}
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY origin NULLS LAST, destination NULLS LAST) = 1
)
SELECT year(trdt) AS posting_year, jrntp,
       if(id IS NULL, 'Error', origin) AS Ship_From_Country,
       if(id IS NULL, 'Error', destination) AS Ship_to_Country,
       vatid, count(*) AS line_count,
       coalesce(sum(saldo), 0) AS base_total, sum(saldo_vat) AS vat_total
FROM ${base_lines}
LEFT JOIN routes ON id = custsupid
GROUP BY ALL
