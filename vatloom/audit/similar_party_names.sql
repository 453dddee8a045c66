WITH named AS (
    SELECT custsupid, arg_min(custsupname, written_name) AS name, string_split(name, '') AS letters
    FROM ${cleaned_parties}
    GROUP BY custsupid
    HAVING length(name) >= 10
), pairs AS (
    SELECT a.custsupid AS custsupid_a, b.custsupid AS custsupid_b, a.letters AS x, b.letters AS y,
           list_distinct(x || y) AS alphabet
    FROM named a JOIN named b ON a.custsupid < b.custsupid
    WHERE abs(length(a.name) - length(b.name)) <= 2
)
-- levenshtein counts bytes, so each letter of a pair is first given a one-byte stand-in.
SELECT custsupid_a, custsupid_b,
       levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN y], '')) AS distance
FROM pairs
WHERE distance <= 2
