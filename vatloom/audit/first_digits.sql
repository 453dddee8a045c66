WITH seen AS (
    SELECT sourceid, regexp_extract(amnt::VARCHAR, '[1-9]')::INTEGER AS leading_digit
    FROM ${classed_lines}
    WHERE is_base AND amnt <> 0
), counted AS (
    SELECT sourceid, digit, count(*) FILTER (leading_digit = digit) AS line_count,
           count(*) * log10(1 + 1 / digit) AS expected_count
    FROM seen, range(1, 10) digits(digit)
    GROUP BY sourceid, digit
)
SELECT *, sum((line_count - expected_count) ^ 2 / expected_count) OVER (PARTITION BY sourceid)
              AS chi_square
FROM counted
