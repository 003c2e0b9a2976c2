SELECT a AS athlete_id_a, b AS athlete_id_b, CASE WHEN decision = 'different' AND joined THEN 'conflict' ELSE decision END AS label, n_reviews FROM (
  WITH RECURSIVE parsed AS (
    SELECT CASE WHEN regexp_full_match(trim(id_a, ' '), '-?[0-9]+') THEN TRY_CAST(trim(id_a, ' ') AS BIGINT) END AS x,
      CASE WHEN regexp_full_match(trim(id_b, ' '), '-?[0-9]+') THEN TRY_CAST(trim(id_b, ' ') AS BIGINT) END AS y,
      reviewed_at, review_id, decision
    FROM identity_reviews
  ),
  pairs AS (
    SELECT least(x, y) AS a, greatest(x, y) AS b, decision, count(*) OVER (PARTITION BY least(x, y), greatest(x, y)) AS n_reviews,
      row_number() OVER (PARTITION BY least(x, y), greatest(x, y) ORDER BY reviewed_at DESC, review_id DESC) AS rn
    FROM parsed WHERE x <> y
  ),
  same AS (
    SELECT a AS u, b AS v FROM pairs WHERE rn = 1 AND decision = 'same'
    UNION SELECT b, a FROM pairs WHERE rn = 1 AND decision = 'same'
  ),
  reach AS (SELECT u, v FROM same UNION SELECT r.u, s.v FROM reach r JOIN same s ON r.v = s.u)
  SELECT a, b, decision, n_reviews, EXISTS (SELECT 1 FROM reach WHERE u = a AND v = b) AS joined
  FROM pairs WHERE rn = 1 AND decision IN ('same', 'different')
)
