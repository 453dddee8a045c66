WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM transaction_lines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (jrntp))))
)
SELECT jrntp, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       if(column_type = 'VARCHAR', count(*) FILTER (regexp_full_match(cell, ' *')), NULL)
           AS blank_count,
       if(column_type = 'VARCHAR', max(length(cell)), NULL) AS max_length
FROM cells
JOIN (DESCRIBE transaction_lines) USING (column_name)
GROUP BY jrntp, column_name, column_type
