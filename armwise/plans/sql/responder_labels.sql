WITH tv AS (SQL_OF(select_trial_visits)),
b AS (SELECT * FROM tv WHERE time = 0), f AS (SELECT * FROM tv WHERE time = 1)
SELECT b.subject_id, b.arm,
  CASE WHEN b.stai_state IS NOT NULL AND f.stai_state IS NOT NULL THEN (b.stai_state - f.stai_state >= 7)::INT END AS responder_state,
  CASE WHEN b.stai_trait IS NOT NULL AND f.stai_trait IS NOT NULL THEN (b.stai_trait - f.stai_trait >= 7)::INT END AS responder_trait
FROM b JOIN f USING (subject_id)
