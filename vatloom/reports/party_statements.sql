WITH entries AS (
    SELECT custsupid, trdt, nr, min(docref) AS docref, sum(debit - credit) AS movement
    FROM ${classed_lines}
    WHERE is_trade AND custsupid IS NOT NULL
    GROUP BY ALL
)
SELECT custsupid, row_number() OVER so_far AS entry_no, trdt, nr, docref, movement,
       sum(movement) OVER so_far AS balance
FROM entries
WINDOW so_far AS (PARTITION BY custsupid ORDER BY trdt NULLS LAST, nr)
