SELECT publication, section, subsection, page_section_prefix, subsec_n, sec_n, pol FROM section_review
WHERE (pol IS NULL OR pol IN (0, 1)) AND NOT coalesce(subsec_n < 0, false)
