WITH v AS (SELECT DISTINCT * FROM survey_variables),
s AS (SELECT DISTINCT source_file, label_set FROM survey_value_labels)
SELECT try_cast(substr(v.source_file, 1, 2) AS INTEGER) AS wave, v.name,
       CASE WHEN regexp_matches(v.name, '^kp[0-9]+_.+$') THEN regexp_extract(v.name, '^kp[0-9]+_(.+)$', 1) END AS stem,
       v.col_ord,
       CASE WHEN starts_with(v.storage_type, 'str') THEN 'string' ELSE 'numeric' END AS dtype,
       (v.label_set IS NOT NULL AND s.label_set IS NOT NULL) AS is_labelled,
       v.var_label, v.display_format AS format
FROM v LEFT JOIN s ON v.source_file = s.source_file AND v.label_set = s.label_set
