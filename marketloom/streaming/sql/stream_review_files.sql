SELECT file_name,
       count(*) FILTER (is_sound) AS accepted,
       count(*) FILTER (NOT is_sound) AS rejected,
       max(review_answer_timestamp) FILTER (is_sound) AS latest_answer
FROM raw_review_files LEFT JOIN file_records USING (file_name)
GROUP BY file_name
