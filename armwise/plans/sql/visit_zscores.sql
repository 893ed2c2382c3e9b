WITH tv AS (SQL_OF(select_trial_visits)),
long AS (
  SELECT subject_id, time, 'stai_state' AS score, arm, stai_state AS value FROM tv
  UNION ALL SELECT subject_id, time, 'stai_trait', arm, stai_trait FROM tv
), m AS (SELECT score, avg(value) AS m, stddev_samp(value) AS s FROM long WHERE time = 0 GROUP BY score)
SELECT l.subject_id, l.time, l.score, l.arm, l.value, (l.value - m.m) / m.s AS z FROM long l JOIN m USING (score)
