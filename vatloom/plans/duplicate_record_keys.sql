SELECT RecordID, DocumentType, count(*) AS count FROM ${vat_table} GROUP BY ALL HAVING count(*) > 1
