WITH records AS (
    SELECT OrderID, count(*) AS record_count,
           coalesce(sum(VAT_Amount_LocalCurrency), 0) AS record_vat
    FROM ${vat_records}
    WHERE OrderID IS NOT NULL
    GROUP BY OrderID
)
SELECT OrderID, record_count, count(nr) AS base_line_count, record_vat,
       coalesce(sum(saldo_vat), 0) AS line_vat, record_vat - line_vat AS overcount
FROM records
LEFT JOIN ${base_lines} ON nr = OrderID
GROUP BY OrderID, record_count, record_vat
HAVING overcount <> 0
