WITH scored AS (
SQL_OF(answers_item_scores)
), tagged AS (
  SELECT *, CASE
    WHEN item_code LIKE 'STAI\_%' ESCAPE '\' AND CAST(regexp_extract(item_code, '([0-9]+)$', 1) AS INT) <= 20 THEN 'STAI_STATE'
    WHEN item_code LIKE 'STAI\_%' ESCAPE '\' THEN 'STAI_TRAIT'
    ELSE regexp_extract(item_code, '^([A-Z]+?)_?[0-9]+$', 1) END AS scale
  FROM scored
)
SELECT subject_id, scale, count(*) AS n_items, count(score) AS n_scored, avg(score) AS mean_score, sum(score) AS sum_score
FROM tagged GROUP BY ALL
