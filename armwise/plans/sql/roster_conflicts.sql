SELECT subject_id, count(*) AS n_rows, count(DISTINCT group_code) AS n_arms, count(DISTINCT group_code) = 2 AS conflict,
  min(randomized_at) AS first_at, max(randomized_at) AS last_at
FROM rosters GROUP BY subject_id HAVING count(*) > 1
