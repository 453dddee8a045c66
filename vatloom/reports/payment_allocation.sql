WITH laid_out AS (
    SELECT *,
           sum(abs(movement)) OVER (PARTITION BY custsupid, movement > 0 ORDER BY entry_no) AS reach,
           reach - abs(movement) AS start,
           (SELECT min(jrntp) FROM ${classed_lines} l
            WHERE is_trade AND l.custsupid = s.custsupid AND l.nr = s.nr
              AND l.trdt IS NOT DISTINCT FROM s.trdt) AS jrntp
    FROM ${party_statements} s
    WHERE movement <> 0
)
SELECT d.custsupid, d.nr AS debit_nr, d.jrntp AS debit_jrntp, d.trdt AS debit_date,
       c.nr AS credit_nr, c.jrntp AS credit_jrntp, c.trdt AS credit_date,
       least(d.reach, c.reach) - greatest(d.start, c.start) AS amount,
       if(c.jrntp = 'P' OR d.jrntp IN ('B', 'C'), d.trdt - c.trdt, c.trdt - d.trdt) AS days_open
FROM laid_out d
JOIN laid_out c ON c.custsupid = d.custsupid AND c.start < d.reach AND d.start < c.reach
WHERE d.movement > 0 AND c.movement < 0
