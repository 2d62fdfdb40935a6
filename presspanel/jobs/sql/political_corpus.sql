WITH a AS ({articles}),
edges AS (
    SELECT publication, 'first' AS pos, string_split(text, chr(10))[1] AS par FROM a WHERE contains(text, chr(10))
    UNION ALL SELECT publication, 'last', string_split(text, chr(10))[-1] FROM a WHERE contains(text, chr(10))
),
boilerplate AS (SELECT publication, pos, par FROM edges GROUP BY ALL HAVING count(*) >= 10),
political AS (
    SELECT *, string_split(text, chr(10)) AS parts FROM a
    WHERE EXISTS (SELECT 1 FROM section_review r WHERE r.pol = 1
                  AND r.publication IS NOT DISTINCT FROM a.publication
                  AND r.section IS NOT DISTINCT FROM a.section
                  AND r.subsection IS NOT DISTINCT FROM a.subsection
                  AND r.page_section_prefix IS NOT DISTINCT FROM a.page_section_prefix)
    QUALIFY row_number() OVER (PARTITION BY title, publication, date, text ORDER BY file_name, art_no) = 1
),
cut AS (
    SELECT p.*, array_to_string(parts[
        CASE WHEN len(parts) > 1 AND EXISTS (SELECT 1 FROM boilerplate b WHERE b.pos = 'first' AND b.par = parts[1]
             AND b.publication IS NOT DISTINCT FROM p.publication) THEN 2 ELSE 1 END :
        len(parts) - CASE WHEN len(parts) > 1 AND EXISTS (SELECT 1 FROM boilerplate b WHERE b.pos = 'last'
             AND b.par = parts[-1] AND b.publication IS NOT DISTINCT FROM p.publication) THEN 1 ELSE 0 END], chr(10)) AS rest
    FROM political p
),
done AS (
    SELECT *, regexp_replace(rest, 'https?://[^)\]\s\x{0B}\x{85}\p{Z}]+([)\]\s\x{0B}\x{85}\p{Z}])', '\1', 'g') AS clean
    FROM cut
)
SELECT d.file_name, d.art_no, d.title, d.publication, t.pub, t.sec, d.date, d.clean AS text
FROM done d JOIN ({texts}) t ON t.file_name = d.file_name AND t.art_no = d.art_no
WHERE regexp_matches(d.clean, '[^\s\x{0B}\x{85}\p{Z}]')
