WITH c AS ({political_corpus}),
w AS (SELECT publication, lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}]+'))) AS term FROM c WHERE publication IS NOT NULL),
u AS (SELECT publication, term, count(*) AS n FROM w GROUP BY ALL),
o AS (SELECT u.publication, i.position, sum(u.n)::BIGINT AS n_words
      FROM u LEFT JOIN outlet_ideology i ON i.publication = u.publication GROUP BY ALL),
s AS (SELECT u.term, sum(o.position * (u.n / o.n_words)) / sum(u.n / o.n_words) AS score
      FROM u JOIN o ON o.publication = u.publication WHERE o.position IS NOT NULL GROUP BY u.term)
SELECT o.publication, o.position, o.n_words, coalesce(sum(CASE WHEN s.score IS NOT NULL THEN u.n END), 0)::BIGINT AS n_scored,
       sum(u.n * s.score) / sum(CASE WHEN s.score IS NOT NULL THEN u.n END) AS estimate
FROM o JOIN u ON u.publication = o.publication LEFT JOIN s ON s.term = u.term
GROUP BY o.publication, o.position, o.n_words
