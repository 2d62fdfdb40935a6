WITH v AS ({cb_variables})
SELECT stem, CAST(count(DISTINCT (dtype, is_labelled)) AS INTEGER) AS n_classes,
       list_sort(list_distinct(list(wave))) AS waves
FROM v WHERE stem IS NOT NULL GROUP BY stem HAVING count(DISTINCT (dtype, is_labelled)) > 1
