SELECT order_id,
       if(order_status IN (FROM missing_markers), NULL, order_status) AS order_status,
       order_purchase_timestamp,
       order_estimated_delivery_date,
       delay_days,
       review_score,
       if(review_comment_title IN (FROM missing_markers), NULL, review_comment_title) AS review_comment_title,
       if(review_comment_message IN (FROM missing_markers), NULL, review_comment_message) AS review_comment_message,
       review_answer_timestamp
FROM orders LEFT JOIN reviews USING (order_id)
