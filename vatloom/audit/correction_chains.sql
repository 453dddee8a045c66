WITH RECURSIVE booked AS (
    SELECT docref, invref FROM transaction_lines WHERE jrntp IN ('P', 'S') AND docref IS NOT NULL
), documents AS (
    SELECT docref,
           min(invref) FILTER (invref <> docref AND invref IN (SELECT docref FROM booked))
               AS parent_docref
    FROM booked
    GROUP BY docref
), descent(docref, root_docref, depth) AS (
    SELECT docref, docref, 0 FROM documents WHERE parent_docref IS NULL
    UNION ALL
    SELECT d.docref, root_docref, depth + 1
    FROM documents d JOIN descent ON d.parent_docref = descent.docref
)
SELECT docref, parent_docref, root_docref, depth,
       if(depth IS NULL, NULL, count(*) OVER (PARTITION BY root_docref)) AS family_size
FROM documents
LEFT JOIN descent USING (docref)
