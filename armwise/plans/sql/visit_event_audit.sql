WITH ps AS (SELECT event_name, subject_id, count(*) AS k FROM visits GROUP BY ALL)
SELECT event_name, sum(k)::BIGINT AS n_rows, count(*) AS n_subjects, count(*) FILTER (WHERE k > 1) AS n_repeat_subjects,
  event_name IN (SELECT event_name FROM visit_schedule) AS scheduled
FROM ps GROUP BY event_name
