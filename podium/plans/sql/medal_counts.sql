SELECT country, gold, silver, bronze, total FROM medal_counts
