WITH cohort AS (
  SELECT subject_id, CASE WHEN any_value(arm_label) = 'Arm 1: Intervention Group' THEN 'treated' ELSE 'control' END AS arm
  FROM rosters GROUP BY subject_id HAVING count(DISTINCT arm_label) = 1
), v AS (SQL_OF(select_trial_visits)),
met AS (
  SELECT arm, [true,
    EXISTS (FROM v WHERE v.subject_id = c.subject_id AND time = 0), EXISTS (FROM v WHERE v.subject_id = c.subject_id AND time = 0.5),
    EXISTS (FROM v WHERE v.subject_id = c.subject_id AND time = 1),
    (SELECT count(*) FROM v WHERE v.subject_id = c.subject_id AND coalesce(stai_state, stai_trait) IS NOT NULL) = 3,
    EXISTS (FROM answers a WHERE a.subject_id = c.subject_id AND form = 'baseline'),
    EXISTS (FROM profiles p WHERE p.subject_id = c.subject_id)] AS met
  FROM cohort c
), steps AS (SELECT unnest(range(1, 8))::INT AS step, unnest(['randomized', 'baseline_visit', 'midpoint_visit', 'final_visit', 'outcome', 'baseline_answers', 'profile']) AS requirement),
n AS (SELECT arm, step, requirement, count(*) FILTER (NOT list_contains(met[1:step], false)) AS n_remaining, count(*) AS randomized FROM met, steps GROUP BY ALL)
SELECT arm, step, requirement, n_remaining,
  coalesce(lag(n_remaining) OVER (PARTITION BY arm ORDER BY step) - n_remaining, 0) AS n_lost, n_remaining / randomized AS share
FROM n
