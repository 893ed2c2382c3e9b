SELECT item_header, ITEM_CODE(item_header) AS item_code, count(DISTINCT answer_id) AS n_rows
FROM answers GROUP BY item_header
