SELECT file_name, art_no,
       regexp_replace(text, 'https?://[^)\]\s\x{0B}\x{85}\p{Z}]+([)\]\s\x{0B}\x{85}\p{Z}])', '\1', 'g') AS text
FROM ({texts}) WHERE text IS NOT NULL
