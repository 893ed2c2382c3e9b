WITH codes AS (
  SELECT code FROM item_texts
  UNION
  SELECT ITEM_CODE(item_header) AS code FROM answers WHERE ITEM_CODE(item_header) IS NOT NULL
)
SELECT c.code, coalesce(t.question_text, c.code) AS text,
  CASE WHEN regexp_matches(c.code, '[0-9]') THEN coalesce(t.question_text, c.code) || '-' || c.code
       ELSE coalesce(t.question_text, c.code) END AS label,
  t.question_text IS NOT NULL AS mapped
FROM codes c LEFT JOIN item_texts t USING (code)
