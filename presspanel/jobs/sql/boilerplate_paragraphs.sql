WITH a AS ({articles}),
p AS (SELECT publication, string_split(text, chr(10)) AS parts FROM a),
e AS (
    SELECT publication, 'first' AS pos, parts[1] AS text FROM p WHERE len(parts) >= 2
    UNION ALL
    SELECT publication, 'last' AS pos, parts[len(parts)] AS text FROM p WHERE len(parts) >= 2
)
SELECT publication, pos, text, CAST(count(*) AS BIGINT) AS n FROM e GROUP BY ALL
