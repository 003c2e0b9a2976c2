SELECT athlete_id, team_id FROM memberships
WHERE athlete_id NOT IN (
  SELECT (CASE WHEN regexp_full_match(trim(old_key, ' '), '-?[0-9]+') THEN TRY_CAST(trim(old_key, ' ') AS BIGINT) END) FROM key_actions k WHERE action = 'delete' AND target = 'athlete' AND (CASE WHEN regexp_full_match(trim(old_key, ' '), '-?[0-9]+') THEN TRY_CAST(trim(old_key, ' ') AS BIGINT) END) IS NOT NULL
    AND (CASE WHEN regexp_full_match(trim(old_key, ' '), '-?[0-9]+') THEN TRY_CAST(trim(old_key, ' ') AS BIGINT) END) IN (SELECT athlete_id FROM athletes)
    AND (CASE WHEN regexp_full_match(trim(old_key, ' '), '-?[0-9]+') THEN TRY_CAST(trim(old_key, ' ') AS BIGINT) END) NOT IN (SELECT athlete_id FROM individual_registrations))
AND team_id NOT IN (
  SELECT (CASE WHEN regexp_full_match(trim(old_key, ' '), '-?[0-9]+') THEN TRY_CAST(trim(old_key, ' ') AS BIGINT) END) FROM key_actions k WHERE action = 'delete' AND target = 'team' AND (CASE WHEN regexp_full_match(trim(old_key, ' '), '-?[0-9]+') THEN TRY_CAST(trim(old_key, ' ') AS BIGINT) END) IS NOT NULL
    AND (CASE WHEN regexp_full_match(trim(old_key, ' '), '-?[0-9]+') THEN TRY_CAST(trim(old_key, ' ') AS BIGINT) END) IN (SELECT team_id FROM teams)
    AND (CASE WHEN regexp_full_match(trim(old_key, ' '), '-?[0-9]+') THEN TRY_CAST(trim(old_key, ' ') AS BIGINT) END) NOT IN (SELECT team_id FROM team_registrations))
