WITH c AS (
    WITH l AS ({long}), s AS ({starts})
    SELECT CAST(date_diff('day', st.start, try_strptime(substr(l.vdatetime, 1, 10), '%Y-%m-%d')::DATE) AS INTEGER) AS response_time,
           CAST(count(*) AS BIGINT) AS n
    FROM l LEFT JOIN s st ON CAST(l.vwave AS INTEGER) = st.wave GROUP BY 1
),
o AS (SELECT *, row_number() OVER (ORDER BY response_time ASC NULLS LAST) AS i, count(*) OVER () AS m FROM c),
r AS (SELECT response_time, n FROM o WHERE i < m)
SELECT response_time, n,
       round_even(CAST(n AS DECIMAL(38, 10)) / CAST(sum(n) OVER () AS DECIMAL(38, 10)), 2)::DOUBLE AS p
FROM r
