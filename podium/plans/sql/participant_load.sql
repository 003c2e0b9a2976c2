SELECT r.participant_id,
  CASE WHEN r.participant_id < 1000000000 THEN 'team'
       WHEN r.participant_id BETWEEN 1000000000 AND 2000000000 THEN 'athlete' ELSE 'unknown' END AS kind,
  CAST(COALESCE(e.n, 0) AS BIGINT) AS n_entry_rows, CAST(r.n AS BIGINT) AS n_events, CAST(COALESCE(m.n, 0) AS BIGINT) AS n_medals
FROM (SELECT participant_id, count(*) AS n FROM registrations GROUP BY 1) r
LEFT JOIN (SELECT participant_id, count(*) AS n FROM entry_rows GROUP BY 1) e USING (participant_id)
LEFT JOIN (SELECT g.participant_id, count(*) AS n FROM medals JOIN registrations g USING (registration_id) GROUP BY 1) m USING (participant_id)
