SELECT category, country, gold, silver, bronze, total,
  CAST(rank() OVER (PARTITION BY category ORDER BY gold DESC, silver DESC, bronze DESC, total DESC, country ASC NULLS FIRST) AS BIGINT) AS rank
FROM (
  SELECT e.category, m.country,
    CAST(count(*) FILTER (WHERE medal = 'gold') AS BIGINT) AS gold,
    CAST(count(*) FILTER (WHERE medal = 'silver') AS BIGINT) AS silver,
    CAST(count(*) FILTER (WHERE medal = 'bronze') AS BIGINT) AS bronze,
    CAST(count(*) AS BIGINT) AS total
  FROM medal_countries m JOIN sport_events e USING (event_id)
  GROUP BY e.category, m.country
)
