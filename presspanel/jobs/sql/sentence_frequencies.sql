SELECT sent, CAST(count(*) AS BIGINT) AS n FROM ({sentences}) GROUP BY sent
