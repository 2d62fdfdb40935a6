WITH t AS ({texts}),
m AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(text, '[\t-\r\x{85}\p{Z}]', ' ', 'g'),
              '([!?][)\]"“”»«]*) +', '\1' || chr(10), 'g'),
              '(\.[)\]"“”»«]*) +([^ \p{Ll}])', '\1' || chr(10) || '\2', 'g'),
              -- Again for full stops that the first pass took as the character after a sentence.
              '(\.[)\]"“”»«]*) +([^ \p{Ll}])', '\1' || chr(10) || '\2', 'g') AS marked
    FROM t
),
s AS (
    SELECT *, list_filter(list_transform(string_split(marked, chr(10)), lambda x: trim(x)), lambda x: x <> '') AS parts FROM m
)
SELECT file_name, art_no, CAST(unnest(range(1, len(parts) + 1)) AS INTEGER) AS sent_ord, pub, sec, date,
       unnest(parts) AS sent
FROM s
