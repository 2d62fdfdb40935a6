SELECT file_name, art_no, text FROM ({texts})
