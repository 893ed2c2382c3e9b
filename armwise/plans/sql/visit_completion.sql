WITH cohort AS (
  SELECT subject_id, any_value(arm_label) AS arm_label FROM rosters GROUP BY subject_id HAVING count(DISTINCT arm_label) = 1
), sched AS (SELECT DISTINCT arm_label, event_name, CAST(time AS DOUBLE) AS time FROM visit_schedule),
rand AS (SELECT arm_label, count(*) AS n_randomized FROM cohort GROUP BY ALL),
per AS (
  SELECT c.arm_label, v.event_name, v.subject_id, count(*) AS k
  FROM visits v JOIN cohort c USING (subject_id) JOIN sched s ON s.arm_label = c.arm_label AND s.event_name = v.event_name
  GROUP BY ALL
), vis AS (SELECT arm_label, event_name, count(*) AS n_visited, count(*) FILTER (WHERE k > 1) AS n_repeated FROM per GROUP BY ALL)
SELECT s.arm_label, s.event_name, s.time, coalesce(r.n_randomized, 0)::BIGINT AS n_randomized,
  coalesce(v.n_visited, 0)::BIGINT AS n_visited,
  CASE WHEN coalesce(r.n_randomized, 0) > 0 THEN coalesce(v.n_visited, 0) / r.n_randomized END AS share,
  coalesce(v.n_repeated, 0)::BIGINT AS n_repeated
FROM sched s LEFT JOIN rand r USING (arm_label) LEFT JOIN vis v USING (arm_label, event_name)
