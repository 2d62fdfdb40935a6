-- The article table without its map of other metadata keys.
WITH lines AS ({lines}),
header AS ({header}),
meta AS ({metadata}),
body AS (
    SELECT file_name, art_no, string_agg(text, chr(10) ORDER BY line_no) AS text
    FROM lines WHERE tx_type = 'body' AND text <> 'Original Gesamtseiten-PDF'
    GROUP BY file_name, art_no
),
mp AS (
    SELECT file_name, art_no,
           bool_or(key = 'section') AS has_section,
           max(CASE WHEN key = 'section' THEN value END) AS m_section,
           max(CASE WHEN key = 'length' THEN value END) AS m_length,
           max(CASE WHEN key = 'load_date' THEN value END) AS m_load_date,
           max(CASE WHEN key = 'byline' THEN value END) AS byline,
           max(CASE WHEN key = 'highlight' THEN value END) AS highlight
    FROM meta GROUP BY file_name, art_no
),
j AS (
    SELECT h.file_name, h.art_no, h.title, h.publication, h.date, h.date_line, mp.*, b.text,
           length(mp.m_section) - length(replace(mp.m_section, ';', '')) AS k,
           string_split_regex(mp.m_section, ';[\s\x{0B}\x{85}\p{Z}]') AS parts
    FROM header h
    JOIN mp ON h.file_name = mp.file_name AND h.art_no = mp.art_no
    JOIN body b ON h.file_name = b.file_name AND h.art_no = b.art_no
    WHERE h.n_header_lines = 3
),
s AS (
    SELECT *,
           CASE WHEN k IN (1, 2, 3) THEN parts[1] ELSE m_section END AS section_raw,
           CASE WHEN k = 3 THEN parts[2] END AS subsection,
           CASE WHEN k IN (1, 2) THEN parts[2] WHEN k = 3 THEN parts[3] END AS page_raw,
           CASE WHEN k = 2 THEN parts[3] WHEN k = 3 THEN parts[4] END AS issue
    FROM j
),
t AS (
    SELECT *, lower(regexp_replace(section_raw, '[\s\x{0B}\x{85}\p{Z}]FQT:(FRÜH|SPÄT)$', '')) AS low FROM s
)
SELECT file_name, art_no, title, publication, date,
       CASE WHEN low IS NOT NULL THEN array_to_string(list_transform(
           regexp_extract_all(low, '[\p{L}\p{M}\p{N}.:]+|[^\p{L}\p{M}\p{N}.:]'),
           lambda x: upper(x[1]) || x[2:]), '') END AS section,
       subsection,
       nullif(regexp_extract(page_raw, '([A-Za-z]+)[0-9]+$', 1), '') AS page_section_prefix,
       try_cast(nullif(regexp_extract(page_raw, '([0-9]+)$', 1), '') AS INTEGER) AS page,
       issue,
       try_cast(nullif(regexp_extract(m_length, '^([0-9]+)', 1), '') AS INTEGER) AS length,
       coalesce(try_strptime(m_load_date, '%B %-d, %Y'), try_strptime(m_load_date, '%-d.%-m.%Y'))::DATE AS load_date,
       byline, highlight, text,
       date_line, has_section, m_section AS raw_section, m_load_date AS raw_load_date
FROM t
