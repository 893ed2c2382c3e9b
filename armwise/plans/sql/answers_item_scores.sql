WITH cells AS (
  SELECT *, ITEM_CODE(item_header) AS item_code
  FROM answers
), items AS (SELECT * FROM cells WHERE item_code IS NOT NULL),
book AS (
  SELECT DISTINCT CASE WHEN instrument = 'AQ' THEN 'AQ' || item_no ELSE instrument || '_' || item_no END AS item_code,
         list_transform(labels, lambda x: lower(x)) AS labels, reversed
  FROM scale_items
), sub AS (
  SELECT subject_id, form, submission_id, max(submitted_at) AS last_at FROM items GROUP BY ALL
), chosen AS (
  SELECT subject_id, form, arg_max(submission_id, (last_at, submission_id)) AS submission_id FROM sub GROUP BY ALL
), kept AS (
  SELECT i.* FROM items i JOIN chosen c USING (subject_id, form, submission_id)
), one AS (
  SELECT subject_id, item_code, arg_max(form, (submitted_at, answer_id)) AS form,
         arg_max(submission_id, (submitted_at, answer_id)) AS submission_id,
         arg_max(answer, (submitted_at, answer_id)) AS raw_answer
  FROM kept GROUP BY ALL
)
SELECT o.subject_id, o.item_code, o.form, o.submission_id, o.raw_answer,
  CASE WHEN list_position(b.labels, lower(o.raw_answer)) > 0 THEN
    CASE WHEN b.reversed THEN 1.0 - (list_position(b.labels, lower(o.raw_answer)) - 1)::DOUBLE / (len(b.labels) - 1)
         ELSE (list_position(b.labels, lower(o.raw_answer)) - 1)::DOUBLE / (len(b.labels) - 1) END
  END AS score
FROM one o LEFT JOIN book b USING (item_code)
