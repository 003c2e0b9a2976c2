SELECT athlete_id, event_date, CAST(len(event_ids) AS BIGINT) AS n_events, event_ids FROM (
  SELECT athlete_id, event_date, list_sort(list(DISTINCT event_id)) AS event_ids FROM (
    SELECT event_id, athlete_id FROM individual_registrations
    UNION ALL SELECT event_id, athlete_id FROM team_registrations JOIN memberships USING (team_id)
  ) JOIN sport_events USING (event_id) WHERE event_date IS NOT NULL GROUP BY athlete_id, event_date
) WHERE len(event_ids) > 1
