SELECT e.event_id, e.discipline, e.form,
  CAST(COALESCE(r.n, 0) AS BIGINT) AS n_registrations,
  CAST(COALESCE(r.ni, 0) AS BIGINT) AS n_individual,
  CAST(COALESCE(r.nt, 0) AS BIGINT) AS n_team,
  CAST(COALESCE(m.n, 0) AS BIGINT) AS n_medals
FROM sport_events e
LEFT JOIN (SELECT event_id, count(*) AS n, count(*) FILTER (WHERE kind = 'athlete') AS ni,
                  count(*) FILTER (WHERE kind = 'team') AS nt FROM all_registrations GROUP BY event_id) r USING (event_id)
LEFT JOIN (SELECT event_id, count(*) AS n FROM medals GROUP BY event_id) m USING (event_id)
