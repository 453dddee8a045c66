WITH bookings AS (
    SELECT nr, sourceid, date_trunc('quarter', trdt)::DATE AS quarter_start, jrntp,
           sum(if(jrntp = 'S', debit - credit, credit - debit)) AS gross
    FROM ${classed_lines}
    WHERE jrntp IN ('P', 'S') AND is_trade
    GROUP BY ALL
)
SELECT sourceid, quarter_start, jrntp, count(*) AS booking_count,
       count(*) FILTER (gross < 0) AS reversal_count,
       coalesce(sum(gross) FILTER (gross > 0), 0) AS normal_total,
       coalesce(-sum(gross) FILTER (gross < 0), 0) AS reversed_total,
       reversal_count / booking_count AS reversal_rate
FROM bookings
GROUP BY sourceid, quarter_start, jrntp
