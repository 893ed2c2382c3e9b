SELECT v.subject_id, v.time, v.arm, v.visit_id, v.recorded_at, b.stai_state AS baseline, v.stai_state AS value,
  v.stai_state - b.stai_state AS rise
FROM (SQL_OF(select_trial_visits)) v JOIN (SQL_OF(select_trial_visits)) b ON b.subject_id = v.subject_id AND b.time = 0
WHERE v.time > 0 AND v.stai_state - b.stai_state >= 7
