-- Metadata fields per article and cleaned key, from the tagged lines.
WITH lines AS ({lines}),
m AS (
    SELECT *, sum(CASE WHEN contains(text, ':') THEN 1 ELSE 0 END)
              OVER (PARTITION BY file_name, art_no ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS fld
    FROM lines WHERE tx_type = 'meta'
),
f AS (
    SELECT file_name, art_no, fld, string_agg(text, '; ' ORDER BY line_no) AS ftext
    FROM m GROUP BY file_name, art_no, fld
),
kv AS (
    SELECT file_name, art_no, fld,
           trim(regexp_replace(lower(CASE WHEN contains(ftext, ':') THEN split_part(ftext, ':', 1)
                                          ELSE ftext END), '[^\p{L}\p{Nd}]+', '_', 'g'), '_') AS key,
           CASE WHEN contains(ftext, ':') THEN
               trim(regexp_replace(substr(ftext, strpos(ftext, ':') + 1), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g'))
           END AS value
    FROM f
)
SELECT file_name, art_no, key, string_agg(value, '; ' ORDER BY fld) AS value
FROM kv GROUP BY file_name, art_no, key
