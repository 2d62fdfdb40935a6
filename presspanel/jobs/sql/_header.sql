-- Title lines per article with the German date read from the third one.
WITH lines AS ({lines}),
t AS (
    SELECT file_name, art_no, CAST(count(*) AS INTEGER) AS n_header_lines,
           max(CASE WHEN line_no = 1 THEN text END) AS title,
           max(CASE WHEN line_no = 2 THEN text END) AS publication,
           max(CASE WHEN line_no = 3 THEN text END) AS date_line
    FROM lines WHERE tx_type = 'title' GROUP BY file_name, art_no
),
d AS (
    SELECT *, regexp_replace(date_line, '^[^0-9]+', '') AS rest FROM t
),
p AS (
    SELECT *,
        regexp_matches(rest, '(?s)^([0-9]{1,2})[\s\x{0B}\x{85}\p{Z}]*\.[\s\x{0B}\x{85}\p{Z}]*(?:(\p{L}+)|(\p{L}{3})[\s\x{0B}\x{85}\p{Z}]*\.|([0-9]{1,2})[\s\x{0B}\x{85}\p{Z}]*\.)[\s\x{0B}\x{85}\p{Z}]*([0-9]{4})(?:[\s\x{0B}\x{85}\p{Z}].*)?$') AS ok,
        regexp_extract(rest, '(?s)^([0-9]{1,2})[\s\x{0B}\x{85}\p{Z}]*\.[\s\x{0B}\x{85}\p{Z}]*(?:(\p{L}+)|(\p{L}{3})[\s\x{0B}\x{85}\p{Z}]*\.|([0-9]{1,2})[\s\x{0B}\x{85}\p{Z}]*\.)[\s\x{0B}\x{85}\p{Z}]*([0-9]{4})(?:[\s\x{0B}\x{85}\p{Z}].*)?$', ['d', 'mn', 'ma', 'mm', 'y']) AS g
    FROM d
),
q AS (
    SELECT *, CASE WHEN g.mn || g.ma <> '' THEN
                  CASE lower(g.mn || g.ma)
                      WHEN 'januar' THEN 1 WHEN 'jan' THEN 1 WHEN 'februar' THEN 2 WHEN 'feb' THEN 2
                      WHEN 'märz' THEN 3 WHEN 'mär' THEN 3 WHEN 'april' THEN 4 WHEN 'apr' THEN 4
                      WHEN 'mai' THEN 5 WHEN 'juni' THEN 6 WHEN 'jun' THEN 6 WHEN 'juli' THEN 7
                      WHEN 'jul' THEN 7 WHEN 'august' THEN 8 WHEN 'aug' THEN 8 WHEN 'september' THEN 9
                      WHEN 'sep' THEN 9 WHEN 'oktober' THEN 10 WHEN 'okt' THEN 10 WHEN 'november' THEN 11
                      WHEN 'nov' THEN 11 WHEN 'dezember' THEN 12 WHEN 'dez' THEN 12 END
              ELSE try_cast(g.mm AS INTEGER) END AS month
    FROM p
)
SELECT file_name, art_no, n_header_lines, title, publication, date_line,
       CASE WHEN ok AND month IS NOT NULL THEN
           try_cast(g.y || '-' || lpad(CAST(month AS VARCHAR), 2, '0') || '-' || lpad(g.d, 2, '0') AS DATE)
       END AS date
FROM q
