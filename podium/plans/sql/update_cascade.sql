SELECT r.registration_id, COALESCE(m.new_id, r.event_id) AS event_id, r.participant_id, r.kind
FROM registrations r LEFT JOIN (
  SELECT old_id, new_id FROM (
    SELECT old_id, new_id, count(*) OVER (PARTITION BY new_id) AS n_same FROM (
      SELECT old_id, (CASE WHEN regexp_full_match(trim(new_key, ' '), '-?[0-9]+') THEN TRY_CAST(trim(new_key, ' ') AS BIGINT) END) AS new_id FROM (
        SELECT (CASE WHEN regexp_full_match(trim(old_key, ' '), '-?[0-9]+') THEN TRY_CAST(trim(old_key, ' ') AS BIGINT) END) AS old_id, arg_max_null(action, (requested_at, action_id)) AS action,
               arg_max_null(new_key, (requested_at, action_id)) AS new_key
        FROM key_actions WHERE action = 'update' AND target = 'event' AND (CASE WHEN regexp_full_match(trim(old_key, ' '), '-?[0-9]+') THEN TRY_CAST(trim(old_key, ' ') AS BIGINT) END) IS NOT NULL
        GROUP BY 1
      ) WHERE action = 'update'
    ) WHERE new_id IS NOT NULL
      AND old_id IN (SELECT event_id FROM sport_events)
      AND new_id NOT IN (SELECT event_id FROM sport_events)
  ) WHERE n_same = 1
) m ON m.old_id = r.event_id
