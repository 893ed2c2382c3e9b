WITH c AS (SQL_OF(change_scores)),
r AS (SELECT c.arm, p.minutes_listened AS x, c.change AS y FROM c JOIN profiles p USING (subject_id)
      WHERE c.score = 'stai_state' AND c.change IS NOT NULL)
SELECT arm, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS r,
  avg(x) AS mean_minutes, avg(y) AS mean_change
FROM r GROUP BY arm
