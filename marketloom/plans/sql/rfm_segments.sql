SELECT customer_unique_id, segment FROM people
