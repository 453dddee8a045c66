WITH booked AS (
    SELECT jrntp, accid, saldo_vat,
           date_trunc('month', min(trdt) OVER ())::DATE AS first_month,
           date_diff('month', first_month, trdt) AS x, max(trdt) OVER () AS last_day
    FROM ${base_lines}
    WHERE trdt IS NOT NULL
), series AS (
    SELECT DISTINCT jrntp, accid, first_month,
           date_diff('month', first_month, last_day) + 1 AS history_months
    FROM booked
), monthly AS (
    SELECT jrntp, accid, x, coalesce(sum(saldo_vat), 0)::DOUBLE AS y
    FROM (SELECT jrntp, accid, unnest(range(history_months)) AS x FROM series)
    LEFT JOIN booked USING (jrntp, accid, x)
    GROUP BY ALL
), fitted AS (
    SELECT jrntp, accid, avg(x) AS mean_x, avg(y) AS mean_y,
           if(count(*) = 1, 0, regr_slope(y, x)) AS slope
    FROM monthly
    GROUP BY ALL
)
SELECT jrntp, accid, (first_month + to_months((history_months + ahead)::INTEGER))::DATE AS month_start,
       history_months, mean_y + slope * (history_months + ahead - mean_x) AS forecast
FROM fitted JOIN series USING (jrntp, accid), range(3) steps(ahead)
