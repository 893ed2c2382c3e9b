WITH z AS (SQL_OF(visit_zscores))
SELECT subject_id, time, any_value(arm) AS arm, avg(z) AS composite, count(z)::INT AS n_scores FROM z GROUP BY subject_id, time
