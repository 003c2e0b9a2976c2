SELECT athlete_id, gold, silver, bronze, rank FROM (
  SELECT athlete_id, gold, silver, bronze,
    CAST(rank() OVER (ORDER BY gold DESC, silver DESC, bronze DESC) AS BIGINT) AS rank
  FROM (
    SELECT i.athlete_id,
      CAST(count(*) FILTER (WHERE medal = 'gold') AS BIGINT) AS gold,
      CAST(count(*) FILTER (WHERE medal = 'silver') AS BIGINT) AS silver,
      CAST(count(*) FILTER (WHERE medal = 'bronze') AS BIGINT) AS bronze
    FROM medals m JOIN individual_registrations i USING (registration_id, event_id)
    GROUP BY i.athlete_id
  )
) WHERE rank <= 10
