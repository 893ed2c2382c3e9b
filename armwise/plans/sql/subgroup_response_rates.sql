WITH y AS (SELECT subject_id, arm, responder_state AS y FROM (SQL_OF(responder_labels)) WHERE responder_state IS NOT NULL),
raw AS (
  SELECT subject_id, 'all' AS field, 'all' AS level FROM profiles
  UNION ALL SELECT subject_id, 'birth_sex', birth_sex FROM profiles
  UNION ALL SELECT subject_id, 'prior_meditate', prior_meditate FROM profiles
  UNION ALL SELECT subject_id, 'ethnicity', ethnicity FROM profiles
  UNION ALL SELECT subject_id, 'diagnosed_anxiety', unnest(string_split(diagnosed_anxiety, ',')) FROM profiles
  UNION ALL SELECT subject_id, 'diagnosed_disorders', unnest(string_split(diagnosed_disorders, ',')) FROM profiles
), tidy AS (SELECT DISTINCT subject_id, field, lower(STRIP(level)) AS level FROM raw),
per AS (
  SELECT field, level, count(*) FILTER (arm = 'treated') AS n_treated, count(*) FILTER (arm = 'control') AS n_control,
    avg(y) FILTER (arm = 'treated') AS rate_treated, avg(y) FILTER (arm = 'control') AS rate_control
  FROM tidy JOIN y USING (subject_id) WHERE level <> '' GROUP BY ALL
), half AS (
  SELECT *, 1.959964 * sqrt(rate_treated * (1 - rate_treated) / n_treated + rate_control * (1 - rate_control) / n_control) AS half FROM per
)
SELECT *, rate_treated - rate_control AS difference, rate_treated - rate_control - half AS ci_lower,
  rate_treated - rate_control + half AS ci_upper
FROM half
