SELECT a.source_file, a.received_at, CAST(count(*) AS BIGINT) AS overtaken_by
FROM workbooks a JOIN workbooks b ON b.source_file > a.source_file AND b.received_at < a.received_at
GROUP BY a.source_file, a.received_at
