SELECT t.athlete_id, a.country, t.gold, t.silver, t.bronze, t.total FROM (
  SELECT i.athlete_id,
    CAST(count(*) FILTER (WHERE medal = 'gold') AS BIGINT) AS gold,
    CAST(count(*) FILTER (WHERE medal = 'silver') AS BIGINT) AS silver,
    CAST(count(*) FILTER (WHERE medal = 'bronze') AS BIGINT) AS bronze,
    CAST(count(*) AS BIGINT) AS total
  FROM medals m JOIN individual_registrations i USING (registration_id, event_id)
  GROUP BY i.athlete_id
) t LEFT JOIN athletes a USING (athlete_id)
