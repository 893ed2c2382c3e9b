WITH s AS (SQL_OF(roster_arm_codes)),
c AS (SELECT site_code, arm, count(*) AS n_subjects FROM s GROUP BY ALL)
SELECT site_code, arm, n_subjects, n_subjects / sum(n_subjects) OVER (PARTITION BY site_code) AS share FROM c
