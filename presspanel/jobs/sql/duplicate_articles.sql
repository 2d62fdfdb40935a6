WITH a AS ({articles})
SELECT arg_min(file_name, (file_name, art_no)) AS file_name,
       arg_min(art_no, (file_name, art_no)) AS art_no, CAST(count(*) AS BIGINT) AS n_copies,
       CAST(count(DISTINCT file_name) AS BIGINT) AS n_files
FROM a GROUP BY title, publication, date, text HAVING count(*) >= 2
