WITH c AS (SQL_OF(change_scores))
SELECT arm, score, count(change) AS n, avg(change) AS mean_change, stddev_samp(change) AS sd_change,
  avg(CASE WHEN change <= -7 THEN 1.0 WHEN change > -7 THEN 0.0 END) AS responder_share
FROM c GROUP BY ALL
