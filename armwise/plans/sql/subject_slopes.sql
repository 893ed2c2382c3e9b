WITH c AS (SQL_OF(composite_anxiety))
SELECT subject_id, any_value(arm) AS arm, count(*)::INT AS n_points, regr_slope(composite, time) AS slope,
  regr_intercept(composite, time) AS intercept
FROM c WHERE composite IS NOT NULL GROUP BY subject_id HAVING count(*) >= 2
