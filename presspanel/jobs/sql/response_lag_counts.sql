WITH l AS ({long}), s AS ({starts})
SELECT CAST(date_diff('day', st.start, try_strptime(substr(l.vdatetime, 1, 10), '%Y-%m-%d')::DATE) AS INTEGER) AS response_time,
       CAST(count(*) AS BIGINT) AS n
FROM l LEFT JOIN s st ON CAST(l.vwave AS INTEGER) = st.wave GROUP BY 1
