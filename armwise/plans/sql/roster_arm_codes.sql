SELECT subject_id,
  CASE WHEN any_value(group_code) = 'hmp' THEN 'treated' ELSE 'control' END AS arm,
  CASE WHEN any_value(group_code) = 'hmp' THEN 0.5 ELSE -0.5 END::DOUBLE AS arm_code,
  arg_min(site_code, (randomized_at, site_code)) AS site_code, min(randomized_at) AS randomized_at
FROM rosters GROUP BY subject_id HAVING count(DISTINCT group_code) = 1
