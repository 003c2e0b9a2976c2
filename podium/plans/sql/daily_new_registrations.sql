SELECT d.day, CAST(d.n AS BIGINT) AS n_entry_rows, CAST(COALESCE(p.n, 0) AS BIGINT) AS n_new_pairs
FROM (SELECT CAST(w.received_at AS DATE) AS day, count(*) AS n
      FROM entry_rows e JOIN workbooks w USING (source_file) GROUP BY 1) d
LEFT JOIN (SELECT day, count(*) AS n FROM (
             SELECT e.participant_id, e.event_id, min(CAST(w.received_at AS DATE)) AS day
             FROM entry_rows e JOIN workbooks w USING (source_file) GROUP BY 1, 2) GROUP BY day) p USING (day)
