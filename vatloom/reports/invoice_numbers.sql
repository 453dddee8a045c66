SELECT chain.docref AS mentioned, coalesce(min(root.invref), root_docref) AS invoice
FROM ${correction_chains} chain
JOIN transaction_lines root ON root.docref = root_docref AND root.jrntp IN ('P', 'S')
GROUP BY chain.docref, root_docref
