SELECT file_name, art_no, title, publication, date_line, date FROM ({header}) WHERE n_header_lines = 3
