WITH tv AS (SQL_OF(select_trial_visits)),
b AS (SELECT * FROM tv WHERE time = 0), f AS (SELECT * FROM tv WHERE time = 1),
j AS (SELECT b.subject_id, b.arm,
   [b.stai_state, b.stai_trait, b.promis_anxiety, b.pss_total, b.panas_positive, b.panas_negative, b.maas_mean] AS bv,
   [f.stai_state, f.stai_trait, f.promis_anxiety, f.pss_total, f.panas_positive, f.panas_negative, f.maas_mean] AS fv
 FROM b JOIN f USING (subject_id)),
names AS (SELECT unnest(['stai_state','stai_trait','promis_anxiety','pss_total','panas_positive','panas_negative','maas_mean']) AS score,
                 unnest(range(1, 8)) AS i)
SELECT j.subject_id, n.score, j.arm, j.bv[n.i] AS baseline, j.fv[n.i] AS final, j.fv[n.i] - j.bv[n.i] AS change
FROM j CROSS JOIN names n
