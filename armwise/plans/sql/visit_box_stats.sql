WITH tv AS (SQL_OF(select_trial_visits)),
long AS (
  SELECT arm, time, 'stai_state' AS score, stai_state AS v FROM tv UNION ALL
  SELECT arm, time, 'stai_trait', stai_trait FROM tv UNION ALL
  SELECT arm, time, 'promis_anxiety', promis_anxiety FROM tv UNION ALL
  SELECT arm, time, 'pss_total', pss_total FROM tv UNION ALL
  SELECT arm, time, 'panas_positive', panas_positive FROM tv UNION ALL
  SELECT arm, time, 'panas_negative', panas_negative FROM tv UNION ALL
  SELECT arm, time, 'maas_mean', maas_mean FROM tv
), q AS (
  SELECT arm, time, score, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM long WHERE v IS NOT NULL GROUP BY ALL
)
SELECT q.arm, q.time, q.score, q.n, q.q1, q.median, q.q3,
  min(l.v) FILTER (WHERE l.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(l.v) FILTER (WHERE l.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
FROM q JOIN long l USING (arm, time, score) WHERE l.v IS NOT NULL GROUP BY q.arm, q.time, q.score, q.n, q.q1, q.median, q.q3
