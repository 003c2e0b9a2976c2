SELECT target, old_key, arg_max_null(action_id, (requested_at, action_id)) AS action_id,
  arg_max_null(action, (requested_at, action_id)) AS action, arg_max_null(new_key, (requested_at, action_id)) AS new_key,
  CAST(count(*) AS BIGINT) AS n_requests
FROM key_actions GROUP BY target, old_key
