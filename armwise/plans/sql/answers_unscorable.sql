WITH items AS (
  SELECT DISTINCT answer_id, submission_id, subject_id, ITEM_CODE(item_header) AS item_code, answer FROM answers
), book AS (
  SELECT DISTINCT CASE WHEN instrument = 'AQ' THEN 'AQ' || item_no ELSE instrument || '_' || item_no END AS item_code,
         list_transform(labels, lambda x: lower(x)) AS labels
  FROM scale_items
)
SELECT i.answer_id, i.submission_id, i.subject_id, i.item_code, i.answer,
       CASE WHEN i.answer IS NULL THEN 'null_answer' ELSE 'unmapped_label' END AS reason
FROM items i LEFT JOIN book b USING (item_code)
WHERE i.item_code IS NOT NULL AND (i.answer IS NULL OR coalesce(list_position(b.labels, lower(i.answer)), 0) = 0)
