SELECT nr, transnr, jrntp, accid, amnttp, amnt,
       CASE WHEN jrntp IS NULL OR jrntp NOT IN ('P', 'S', 'M') THEN 'other_journal'
            WHEN NOT in_scope THEN 'memo_without_vat'
            WHEN is_trade THEN 'gross'
            WHEN is_vat THEN 'vat'
            WHEN is_base THEN 'base'
            ELSE 'unclassified' END AS line_class
FROM ${classed_lines}
