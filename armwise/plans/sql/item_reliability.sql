WITH scored AS (SQL_OF(answers_item_scores)),
items AS (
  SELECT DISTINCT CASE WHEN instrument = 'AQ' THEN 'AQ' || item_no ELSE instrument || '_' || item_no END AS item_code,
    CASE WHEN instrument = 'STAI' AND item_no <= 20 THEN 'STAI_STATE' WHEN instrument = 'STAI' THEN 'STAI_TRAIT' ELSE instrument END AS scale
  FROM scale_items
), s AS (SELECT * FROM scored JOIN items USING (item_code) WHERE score IS NOT NULL),
met AS (
  SELECT a.item_code AS i, b.item_code AS j, count(*) AS n, covar_samp(a.score, b.score) AS c
  FROM s a JOIN s b ON a.scale = b.scale AND a.subject_id IS NOT DISTINCT FROM b.subject_id GROUP BY ALL
), c AS (
  SELECT a.scale, a.item_code AS i, b.item_code AS j, CASE WHEN n > 1 THEN c END AS c
  FROM items a JOIN items b USING (scale) LEFT JOIN met ON i = a.item_code AND j = b.item_code
), whole AS (
  SELECT scale, count(c) = count(*) AS full_scale, sqrt(count(*)) AS k, sum(c) AS total, sum(c) FILTER (i = j) AS own FROM c GROUP BY scale
), rest AS (
  SELECT x.item_code, count(c) = count(*) AS full_rest, sqrt(count(*)) AS k, sum(c) AS total, sum(c) FILTER (i = j) AS own
  FROM items x JOIN c ON c.scale = x.scale AND c.i <> x.item_code AND c.j <> x.item_code GROUP BY ALL
), line AS (
  SELECT i AS item_code, sum(c) FILTER (i <> j) AS across, sum(c) FILTER (i = j) AS variance FROM c GROUP BY ALL
)
SELECT x.scale, x.item_code, (SELECT count(*) FROM s WHERE s.item_code = x.item_code) AS n,
  CASE WHEN full_scale AND w.k > 1 AND w.total > 1e-12 THEN w.k / (w.k - 1) * (1 - w.own / w.total) END AS alpha,
  CASE WHEN full_rest AND r.k > 1 AND r.total > 1e-12 THEN r.k / (r.k - 1) * (1 - r.own / r.total) END AS alpha_without,
  CASE WHEN full_scale AND variance > 1e-12 AND r.total > 1e-12 THEN across / sqrt(variance * r.total) END AS rest_correlation
FROM items x JOIN whole w USING (scale) LEFT JOIN rest r USING (item_code) LEFT JOIN line USING (item_code)
