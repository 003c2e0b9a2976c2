SELECT category, CAST(trunc(date_diff('day', birth_date, DATE '2026-01-01') / 365.25) AS BIGINT) AS age,
  CAST(count(*) AS BIGINT) AS n_athletes
FROM athletes GROUP BY ALL
