WITH c AS ({political_corpus}),
l AS (SELECT lower(word) AS word, avg(polarity) AS polarity FROM sentiment_lexicon GROUP BY lower(word)),
w AS (SELECT file_name, art_no, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}]+')) AS word FROM c),
s AS (SELECT file_name, art_no, avg(polarity) AS tone FROM w JOIN l ON l.word = w.word GROUP BY file_name, art_no),
a AS (SELECT c.date, s.tone FROM c LEFT JOIN s ON s.file_name = c.file_name AND s.art_no = c.art_no),
i AS (
    SELECT wave, lfdn, try_cast(left(t, 10) AS DATE) AS interview_day FROM (
        SELECT 16 AS wave, lfdn, kp16_datetime AS t FROM panel_wave16
        UNION ALL SELECT 17, lfdn, kp17_datetime FROM panel_wave17
        UNION ALL SELECT 18, lfdn, kp18_datetime FROM panel_wave18
        UNION ALL SELECT 19, lfdn, kp19_datetime FROM panel_wave19
        UNION ALL SELECT 20, lfdn, kp20_datetime FROM panel_wave20)
),
d AS (
    SELECT e.interview_day, count(a.date) AS n, avg(a.tone) AS tone
    FROM (SELECT DISTINCT interview_day FROM i WHERE interview_day IS NOT NULL) e
    LEFT JOIN a ON a.date < e.interview_day AND a.date >= e.interview_day - 7
    GROUP BY e.interview_day
)
SELECT i.wave, i.lfdn, i.interview_day, d.n AS n_articles, d.tone
FROM i LEFT JOIN d ON d.interview_day = i.interview_day
