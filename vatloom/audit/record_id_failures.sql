WITH checked AS (
    SELECT nr, transnr, if(is_trade, 'OrderID', 'RecordID') AS target,
           if(is_trade, nr::VARCHAR, transnr) AS spelled,
           CASE WHEN spelled IS NULL THEN 'missing'
                WHEN NOT regexp_full_match(spelled, ' *[+-]?[0-9]+ *') THEN 'not_a_number'
                WHEN try_cast(spelled AS INTEGER) IS NULL THEN 'out_of_range' END AS reason
    FROM ${classed_lines}
    WHERE in_scope AND (is_trade OR is_base)
)
SELECT nr, transnr, target, reason, count(*) AS line_count
FROM checked
WHERE reason IS NOT NULL
GROUP BY ALL
