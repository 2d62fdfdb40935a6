WITH a AS ({articles})
SELECT file_name, art_no, publication, section, date FROM a
WHERE EXISTS (SELECT 1 FROM section_review r WHERE r.pol = 1
              AND r.publication IS NOT DISTINCT FROM a.publication
              AND r.section IS NOT DISTINCT FROM a.section
              AND r.subsection IS NOT DISTINCT FROM a.subsection
              AND r.page_section_prefix IS NOT DISTINCT FROM a.page_section_prefix)
