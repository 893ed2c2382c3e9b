WITH cohort AS (
  SELECT subject_id, any_value(arm_label) AS arm_label FROM rosters GROUP BY subject_id HAVING count(DISTINCT arm_label) = 1
), sched AS (SELECT DISTINCT arm_label, event_name, CAST(time AS DOUBLE) AS time FROM visit_schedule),
m AS (
  SELECT v.*, s.time, c.arm_label FROM visits v JOIN cohort c USING (subject_id) JOIN sched s ON s.arm_label = c.arm_label AND s.event_name = v.event_name
), r AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id, time ORDER BY recorded_at DESC, visit_id DESC) AS rn FROM m
)
SELECT subject_id, time, CASE WHEN arm_label = 'Arm 1: Intervention Group' THEN 'treated' ELSE 'control' END AS arm,
  event_name, visit_id, recorded_at, stai_state, stai_trait, promis_anxiety, pss_total, panas_positive, panas_negative, maas_mean
FROM r WHERE rn = 1
