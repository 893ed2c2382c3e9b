WITH items AS (
  SELECT DISTINCT answer_id, submission_id, subject_id, form, submitted_at, ITEM_CODE(item_header) AS item_code, answer
  FROM answers
), book AS (
  SELECT DISTINCT CASE WHEN instrument = 'AQ' THEN 'AQ' || item_no ELSE instrument || '_' || item_no END AS item_code,
         list_transform(labels, lambda x: lower(x)) AS labels,
         CASE WHEN instrument = 'AQ' THEN 'survey2' ELSE 'baseline' END AS form
  FROM scale_items
), expected AS (SELECT form, count(*)::INT AS expected_items FROM book GROUP BY form),
flagged AS (
  SELECT i.*, coalesce(list_position(b.labels, lower(i.answer)), 0) > 0 AS is_scored
  FROM items i LEFT JOIN book b USING (item_code) WHERE i.item_code IS NOT NULL
)
SELECT f.submission_id, any_value(f.subject_id) AS subject_id, f.form, count(*) AS n_cells,
  count(*) FILTER (WHERE is_scored) AS n_scored, count(*) FILTER (WHERE answer IS NULL) AS n_null,
  count(*) FILTER (WHERE NOT is_scored AND answer IS NOT NULL) AS n_unmapped,
  any_value(e.expected_items) AS expected_items, min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM flagged f LEFT JOIN expected e USING (form) GROUP BY f.submission_id, f.form
