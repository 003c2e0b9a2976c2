SELECT CASE grouping(e.discipline, m.country) WHEN 0 THEN 'discipline_country' WHEN 1 THEN 'discipline' ELSE 'all' END AS level,
  e.discipline, m.country,
  CAST(count(*) FILTER (WHERE medal = 'gold') AS BIGINT) AS gold,
  CAST(count(*) FILTER (WHERE medal = 'silver') AS BIGINT) AS silver,
  CAST(count(*) FILTER (WHERE medal = 'bronze') AS BIGINT) AS bronze,
  CAST(count(*) AS BIGINT) AS total
FROM medal_countries m LEFT JOIN sport_events e USING (event_id)
GROUP BY ROLLUP (e.discipline, m.country)
