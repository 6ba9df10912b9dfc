SELECT order_id, review_id, review_score, review_answer_timestamp, origin
FROM (SELECT *, 'extract' AS origin FROM reviews
      UNION ALL BY NAME
      SELECT *, 'file' AS origin FROM file_records WHERE is_sound)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY review_answer_timestamp DESC NULLS FIRST, review_id DESC, review_score DESC NULLS LAST, origin DESC) = 1
