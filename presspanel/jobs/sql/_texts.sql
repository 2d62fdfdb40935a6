WITH a AS ({articles})
SELECT a.file_name, a.art_no, o.pub,
       CASE WHEN coalesce(a.subsection, '') <> '' THEN a.section || '-' || a.subsection
            WHEN coalesce(a.page_section_prefix, '') <> '' THEN a.section || '-' || a.page_section_prefix
            ELSE a.section END AS sec,
       a.text, a.date
FROM a LEFT JOIN outlet_codes o ON a.publication = o.publication
