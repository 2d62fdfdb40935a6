SELECT DISTINCT try_cast(substr(v.source_file, 1, 2) AS INTEGER) AS wave, v.name, l.code, l.label
FROM (SELECT DISTINCT source_file, name, label_set FROM survey_variables) v
JOIN survey_value_labels l ON v.source_file = l.source_file AND v.label_set = l.label_set
