SELECT country, gold, silver, bronze, total,
  CAST(rank() OVER (ORDER BY gold DESC, silver DESC, bronze DESC, total DESC, country ASC NULLS FIRST) AS BIGINT) AS rank
FROM medal_counts
